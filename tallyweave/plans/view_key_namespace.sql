-- Batch view (master archive) and both real-time views (all records) in one key space.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset",
           CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id,
           key,
           coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages
    WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks') AND length(key) > 0
), fields AS (
    SELECT zone, dir_name, file_name, line_no, line,
           string_split(regexp_replace(replace(replace(line, '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM archive_lines
), accepted AS (
    SELECT zone, f[1] AS key, TRY_CAST(f[2] AS INTEGER) AS value
    FROM fields
    WHERE len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
), views AS (
    SELECT 'BView' AS view, key, CAST(sum(value) AS BIGINT) AS total FROM accepted WHERE zone = 'raw' GROUP BY key
    UNION ALL
    SELECT v.view, r.key, CAST(sum(r.value) AS BIGINT) AS total
    FROM records r CROSS JOIN (VALUES ('RTView1'), ('RTView2')) v(view)
    GROUP BY v.view, r.key
)
SELECT view, key, view || '::' || key AS view_key, total FROM views
