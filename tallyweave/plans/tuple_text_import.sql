-- Every archive line with its parsed key and value, or rejected.
WITH fields AS (
    SELECT zone, dir_name, file_name, line_no, line,
           string_split(regexp_replace(replace(replace(line, '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM archive_lines
), checked AS (
    SELECT *, len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AS ok
    FROM fields
)
SELECT zone, dir_name, file_name, line_no, line,
       CASE WHEN ok THEN f[1] END AS key,
       CASE WHEN ok THEN TRY_CAST(f[2] AS INTEGER) END AS value,
       NOT ok AS rejected
FROM checked
