-- Per key: batch total, merged total and the naive batch-plus-active-views read.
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
    SELECT zone, dir_name, file_name, line_no, line,
           string_split(regexp_replace(replace(replace(line, '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM archive_lines
), accepted AS (
    SELECT zone, f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS value
    FROM fields
    WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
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
), last_cut AS (
    SELECT max(cut) AS cut FROM cycles
), contributions AS (
    SELECT key, value, NULL AS batch_id FROM accepted
    UNION ALL
    SELECT key, value, batch_id FROM records
), sums AS (
    SELECT key,
           CAST(sum(value) FILTER (WHERE batch_id IS NULL OR batch_id <= (SELECT cut FROM last_cut)) AS BIGINT) AS batch_total,
           CAST(sum(value) AS BIGINT) AS merged_total
    FROM contributions
    GROUP BY key
), active_views AS (
    SELECT key, sum(total) AS total FROM rt WHERE active GROUP BY key
)
SELECT s.key, s.batch_total, s.merged_total,
       CAST(coalesce(s.batch_total, 0) + coalesce(a.total, 0) AS BIGINT) AS naive_total,
       coalesce(s.batch_total, 0) + coalesce(a.total, 0) <> s.merged_total AS differs
FROM sums s LEFT JOIN active_views a ON a.key = s.key
