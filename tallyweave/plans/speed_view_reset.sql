-- RTView1 emptied after the 100th signal micro-batch; RTView2 never emptied.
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
), reset AS (
    SELECT cut FROM cycles WHERE cycle = 100
)
SELECT 'RTView1' AS view, key, CAST(sum(value) AS BIGINT) AS total
FROM records
WHERE batch_id > coalesce((SELECT cut FROM reset), -9223372036854775807)
GROUP BY key
UNION ALL
SELECT 'RTView2' AS view, key, CAST(sum(value) AS BIGINT) AS total
FROM records
GROUP BY key
