-- Per key, the archive's total with and without directories that repeat one written less than 5 s before.
WITH dirs AS (
    SELECT zone, dir_name, TRY_CAST(dir_name AS BIGINT) AS at,
           md5(string_agg(file_name || chr(1) || line_no || chr(1) || line, chr(2) ORDER BY file_name, line_no, line)) AS content
    FROM archive_lines GROUP BY zone, dir_name
), copies AS (
    SELECT zone, dir_name FROM dirs d
    WHERE EXISTS (SELECT 1 FROM dirs e WHERE e.content = d.content AND d.at - e.at BETWEEN 1 AND 4999)
), fields AS (
    SELECT string_split(regexp_replace(replace(replace(a.line, '(', ''), ')', ''), ',+$', ''), ',') AS f,
           c.dir_name IS NOT NULL AS copied
    FROM archive_lines a LEFT JOIN copies c ON c.zone = a.zone AND c.dir_name = a.dir_name
), accepted AS (
    SELECT f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS value, copied
    FROM fields
    WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
SELECT key, CAST(sum(value) AS BIGINT) AS archived_total,
       CAST(coalesce(sum(value) FILTER (WHERE NOT copied), 0) AS BIGINT) AS repaired_total,
       count(*) FILTER (WHERE copied) AS copied_lines
FROM accepted GROUP BY key
