-- Both real-time views after all signals under the staggered three-signal rotation.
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
), views(view, r, initial) AS (
    VALUES ('RTView1', 4, true), ('RTView2', 2, false)
), state AS (
    SELECT view,
           CASE WHEN s < r THEN 0 ELSE s - (s - r) % 3 END AS since,
           CASE WHEN s < r - 1 THEN initial ELSE (s - r + 1) % 3 <> 0 END AS active
    FROM views, (SELECT count(*) AS s FROM cycles)
), tagged AS (
    SELECT r.*, (SELECT count(*) FROM cycles c WHERE c.cut < r.batch_id) AS epoch
    FROM records r
), rt AS (
    SELECT st.view, st.active, t.key, CAST(sum(t.value) AS BIGINT) AS total
    FROM tagged t JOIN state st ON t.epoch >= st.since
    GROUP BY st.view, st.active, t.key
)
SELECT view, active, key, total FROM rt
