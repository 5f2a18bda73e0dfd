-- Totals per key over the parseable lines of the master zone.
WITH fields AS (
    SELECT zone, dir_name, file_name, line_no, line,
           string_split(regexp_replace(replace(replace(line, '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM archive_lines
), accepted AS (
    SELECT zone, f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS value
    FROM fields
    WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
SELECT key, CAST(sum(value) AS BIGINT) AS total
FROM accepted
WHERE zone = 'raw'
GROUP BY key
