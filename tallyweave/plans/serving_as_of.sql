-- Totals per key as read in micro-batch 2040: the newest version before it, and later records up to it.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset",
           CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id,
           key,
           coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages
    WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks') AND length(key) > 0
), cycles AS (
    SELECT row_number() OVER (ORDER BY b) AS cycle, b AS cut
    FROM (SELECT DISTINCT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS b
          FROM batch_signals)
), fields AS (
    SELECT string_split(regexp_replace(replace(replace(line, '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM archive_lines
), accepted AS (
    SELECT f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS value
    FROM fields
    WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
), version AS (
    SELECT coalesce(max(cycle), 0) AS cycle, coalesce(max(cut), -1000000) AS cut FROM cycles WHERE cut < 2040
), parts AS (
    SELECT key, value AS in_view, 0 AS since FROM accepted
    UNION ALL
    SELECT key, CASE WHEN batch_id <= cut THEN value ELSE 0 END, CASE WHEN batch_id > cut THEN value ELSE 0 END
    FROM records, version WHERE batch_id <= 2040
)
SELECT key, (SELECT cycle FROM version) AS cycle, CAST(sum(in_view) AS BIGINT) AS batch_total,
       CAST(sum(since) AS BIGINT) AS increment_total, CAST(sum(in_view + since) AS BIGINT) AS total
FROM parts GROUP BY key
