-- One row per signal micro-batch, numbered in order.
WITH per_batch AS (
    SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS cut_batch_id,
           count(*) AS signal_rows, min(arrival_ts) AS first_signal_ts
    FROM batch_signals
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY cut_batch_id) AS BIGINT) AS cycle, cut_batch_id,
       CAST(signal_rows AS BIGINT) AS signal_rows, first_signal_ts AT TIME ZONE 'UTC' AS first_signal_ts
FROM per_batch
