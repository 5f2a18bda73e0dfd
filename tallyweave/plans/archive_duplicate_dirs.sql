-- Directories whose whole content equals that of a directory with a smaller numeric name.
WITH dirs AS (
    SELECT zone, dir_name, TRY_CAST(dir_name AS HUGEINT) AS ord, count(*) AS line_rows,
           list(struct_pack(f := file_name, n := line_no, l := line) ORDER BY file_name, line_no, line) AS content
    FROM archive_lines
    GROUP BY zone, dir_name
)
SELECT a.zone, a.dir_name, arg_min(b.dir_name, b.ord) AS copy_of, CAST(a.line_rows AS BIGINT) AS line_rows
FROM dirs a
JOIN dirs b ON a.content = b.content AND b.ord < a.ord
GROUP BY a.zone, a.dir_name, a.line_rows
