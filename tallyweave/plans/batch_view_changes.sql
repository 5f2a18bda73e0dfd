-- Per cycle, the keys whose total is new or differs from the cycle before.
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
), gained AS (
    SELECT 1 AS cycle, f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS value
    FROM fields
    WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
      AND EXISTS (SELECT 1 FROM cycles)
    UNION ALL
    SELECT c.cycle, r.key, r.value FROM records r ASOF JOIN cycles c ON r.batch_id <= c.cut
), totals AS (
    SELECT cycle, key, sum(sum(value)) OVER (PARTITION BY key ORDER BY cycle) AS total
    FROM gained GROUP BY cycle, key
), steps AS (
    SELECT cycle, key, lag(total) OVER (PARTITION BY key ORDER BY cycle) AS previous_total, total FROM totals
)
SELECT cycle, key, CAST(previous_total AS BIGINT) AS previous_total, CAST(total AS BIGINT) AS total
FROM steps WHERE previous_total IS DISTINCT FROM total
