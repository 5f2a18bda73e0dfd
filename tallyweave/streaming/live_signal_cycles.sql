-- State of the batch view and of both real-time views after each cycle.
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
), per_batch AS (
    SELECT batch_id, sum(value) AS total FROM records GROUP BY batch_id
), first_seen AS (
    SELECT key, min(b) AS b
    FROM (SELECT key, -1000000 AS b FROM accepted UNION ALL SELECT key, batch_id FROM records) GROUP BY key
), rotation AS (
    SELECT cycle, cut,
           CASE WHEN cycle < 4 THEN 0 ELSE cycle - (cycle - 4) % 3 END AS since1,
           CASE WHEN cycle < 2 THEN 0 ELSE cycle - (cycle - 2) % 3 END AS since2
    FROM cycles
)
SELECT r.cycle, r.cut AS cut_batch_id,
       (SELECT count(*) FROM first_seen f WHERE f.b <= r.cut) AS batch_keys,
       CAST(coalesce((SELECT sum(value) FROM accepted), 0) + coalesce((SELECT sum(total) FROM per_batch p WHERE p.batch_id <= r.cut), 0) AS BIGINT) AS batch_total,
       r.cycle < 3 OR (r.cycle - 3) % 3 <> 0 AS rtview1_active,
       CAST(coalesce((SELECT sum(total) FROM per_batch p WHERE p.batch_id <= r.cut AND p.batch_id > coalesce(c1.cut, -1000000)), 0) AS BIGINT) AS rtview1_total,
       r.cycle >= 1 AND (r.cycle - 1) % 3 <> 0 AS rtview2_active,
       CAST(coalesce((SELECT sum(total) FROM per_batch p WHERE p.batch_id <= r.cut AND p.batch_id > coalesce(c2.cut, -1000000)), 0) AS BIGINT) AS rtview2_total
FROM rotation r
LEFT JOIN cycles c1 ON c1.cycle = r.since1
LEFT JOIN cycles c2 ON c2.cycle = r.since2
