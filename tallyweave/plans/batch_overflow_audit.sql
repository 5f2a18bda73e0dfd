-- Keys whose exact total leaves the 32-bit range, with the 32-bit wrapped value.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset",
           CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id,
           key,
           coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages
    WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks') AND length(key) > 0
), fields AS (
    SELECT zone, dir_name, file_name, line_no, line,
           string_split(regexp_replace(replace(replace(line, '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM archive_lines
), accepted AS (
    SELECT zone, f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS value
    FROM fields
    WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
), totals AS (
    SELECT key, CAST(sum(value) AS BIGINT) AS total
    FROM (SELECT key, value FROM accepted UNION ALL SELECT key, value FROM records)
    GROUP BY key
), low AS (
    SELECT key, total, ((total % 4294967296) + 4294967296) % 4294967296 AS m FROM totals
    WHERE total < -2147483648 OR total > 2147483647
)
SELECT key, total, CAST(CASE WHEN m >= 2147483648 THEN m - 4294967296 ELSE m END AS INTEGER) AS wrapped_total
FROM low
