-- Per hour, the lines and records of the master dataset and the total of their values.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", epoch_us(arrival_ts) AS arrived,
           CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id,
           key,
           coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages
    WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks') AND length(key) > 0
), fields AS (
    SELECT TRY_CAST(dir_name AS BIGINT) AS ms,
           string_split(regexp_replace(replace(replace(line, '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM archive_lines
), content AS (
    SELECT floor(ms / 3600000) AS h, 1 AS line, 0 AS record,
           CASE WHEN len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS value
    FROM fields
    UNION ALL
    SELECT floor(arrived / 3600000000), 0, 1, value FROM records
    WHERE batch_id <= (SELECT max(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000)) FROM batch_signals)
)
SELECT make_timestamptz(CAST(h AS BIGINT) * 3600000000) AS hour, CAST(sum(line) AS BIGINT) AS lines,
       CAST(sum(record) AS BIGINT) AS records, CAST(coalesce(sum(value), 0) AS BIGINT) AS total
FROM content GROUP BY h
