-- Rotation state of each real-time view after s = 0..S signal micro-batches.
WITH cycles AS (
    SELECT row_number() OVER (ORDER BY b) AS cycle, b AS cut
    FROM (SELECT DISTINCT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS b
          FROM batch_signals)
), steps AS (
    SELECT CAST(s AS BIGINT) AS s, c.cut AS signal_batch_id
    FROM range(0, (SELECT count(*) FROM cycles) + 1) t(s)
    LEFT JOIN cycles c ON c.cycle = t.s
), views(view, r, initial) AS (
    VALUES ('RTView1', 4, true), ('RTView2', 2, false)
)
SELECT v.view, st.s, st.signal_batch_id,
       CASE WHEN st.s < v.r - 1 THEN v.initial ELSE (st.s - v.r + 1) % 3 <> 0 END AS active,
       CAST(CASE WHEN st.s < v.r THEN 0 ELSE st.s - (st.s - v.r) % 3 END AS BIGINT) AS since_epoch,
       st.s >= v.r AND (st.s - v.r) % 3 = 0 AS cleared
FROM steps st CROSS JOIN views v
