-- Batch view and both real-time views of the whole application.
WITH launches AS (
    SELECT * FROM app_launches
    WHERE coalesce(args IS NOT NULL AND len(args) = 4 AND len(list_filter(args, lambda a: a IS NULL)) = 0, false)
), topics AS (
    SELECT DISTINCT unnest(string_split(args[2], ',')) AS topic FROM launches
), records AS (
    SELECT DISTINCT topic, "partition", "offset", CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id, key, coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages
    WHERE topic IN (SELECT topic FROM topics) AND length(key) > 0
      AND arrival_ts >= (SELECT min(started_ts) FROM launches)
), cycles AS (
    SELECT row_number() OVER (ORDER BY b) AS cycle, b AS cut
    FROM (SELECT DISTINCT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS b FROM batch_signals)
), fields AS (
    SELECT zone, string_split(regexp_replace(replace(replace(line, '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM archive_lines
), accepted AS (
    SELECT f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS value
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
), all_views AS (
    SELECT 'BView' AS view, key, CAST(sum(value) AS BIGINT) AS total
    FROM (SELECT key, value FROM accepted
          UNION ALL
          SELECT key, value FROM records WHERE batch_id <= (SELECT max(cut) FROM cycles))
    GROUP BY key
    UNION ALL
    SELECT view, key, total FROM rt
)
SELECT view, key, total FROM all_views
