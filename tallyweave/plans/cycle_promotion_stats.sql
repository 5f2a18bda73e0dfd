-- Per cycle: micro-batch range, records, distinct keys and value sum promoted, and time since the previous cycle.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id, key,
           coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages
    WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks') AND length(key) > 0
), cycles AS (
    SELECT row_number() OVER (ORDER BY b) AS cycle, b AS cut, first_ts
    FROM (SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS b, min(arrival_ts) AS first_ts FROM batch_signals GROUP BY 1)
), tagged AS (
    SELECT r.*, (SELECT count(*) FROM cycles c WHERE c.cut < r.batch_id) + 1 AS cycle
    FROM records r
), per_cycle AS (
    SELECT cycle, count(*) AS n, count(DISTINCT key) AS k, sum(value) AS v
    FROM tagged
    WHERE cycle <= (SELECT count(*) FROM cycles)
    GROUP BY cycle
)
SELECT CAST(c.cycle AS BIGINT) AS cycle,
       lag(c.cut) OVER (ORDER BY c.cycle) AS previous_cut_batch_id,
       c.cut AS cut_batch_id,
       CAST(coalesce(p.n, 0) AS BIGINT) AS records,
       CAST(coalesce(p.k, 0) AS BIGINT) AS keys,
       CAST(coalesce(p.v, 0) AS BIGINT) AS value_total,
       (epoch_us(c.first_ts) - epoch_us(lag(c.first_ts) OVER (ORDER BY c.cycle))) / 1000000.0 AS seconds_since_previous
FROM cycles c LEFT JOIN per_cycle p ON p.cycle = c.cycle
