-- The master after every cycle: records up to the last cut, each under its first covering cycle.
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
)
SELECT CAST((SELECT count(*) FROM cycles c WHERE c.cut < r.batch_id) + 1 AS BIGINT) AS cycle,
       r.topic, r."partition", r."offset", r.batch_id, r.key, r.value
FROM records r
WHERE r.batch_id <= (SELECT max(cut) FROM cycles)
