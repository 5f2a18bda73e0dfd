-- Each request's answer from the old store layout and from the serving merge, at the time it was asked.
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
), requests AS (
    SELECT request_id,
           CAST(floor((epoch_us(asked_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS a,
           CASE WHEN instr(redis_key, '::') > 0 THEN left(redis_key, instr(redis_key, '::') - 1) END AS view,
           CASE WHEN instr(redis_key, '::') > 0 THEN substr(redis_key, instr(redis_key, '::') + 2) END AS key
    FROM lookup_requests
), seen AS (
    SELECT r.*, (SELECT count(*) FROM cycles c WHERE c.cut < r.a) AS s FROM requests r
), since AS (
    SELECT *, CASE view WHEN 'BView' THEN s WHEN 'RTView1' THEN CASE WHEN s < 4 THEN 0 ELSE s - (s - 4) % 3 END
                        WHEN 'RTView2' THEN CASE WHEN s < 2 THEN 0 ELSE s - (s - 2) % 3 END END AS number
    FROM seen
), bounded AS (
    SELECT q.*, coalesce(c.cut, -1000000) AS cut FROM since q LEFT JOIN cycles c ON c.cycle = q.number
), per_batch AS (
    SELECT key, batch_id, sum(value) AS total FROM records GROUP BY key, batch_id
), lines AS (
    SELECT key, sum(value) AS total FROM accepted GROUP BY key
), sums AS (
    SELECT q.request_id,
           sum(p.total) AS everything,
           sum(p.total) FILTER (WHERE p.batch_id <= q.cut) AS upto_cut,
           sum(p.total) FILTER (WHERE p.batch_id > q.cut) AS after_cut
    FROM bounded q JOIN per_batch p ON p.key = q.key AND p.batch_id < q.a
    GROUP BY q.request_id
), answers AS (
    SELECT q.request_id,
           CAST(CASE WHEN q.view = 'BView' THEN CASE WHEN l.total IS NOT NULL OR s.upto_cut IS NOT NULL THEN coalesce(l.total, 0) + coalesce(s.upto_cut, 0) END
                     WHEN q.view IN ('RTView1', 'RTView2') THEN s.after_cut END AS BIGINT) AS old_answer,
           CAST(CASE WHEN l.total IS NOT NULL OR s.everything IS NOT NULL THEN coalesce(l.total, 0) + coalesce(s.everything, 0) END AS BIGINT) AS merged_answer
    FROM bounded q LEFT JOIN lines l ON l.key = q.key LEFT JOIN sums s ON s.request_id = q.request_id
)
SELECT request_id, old_answer, merged_answer, old_answer IS DISTINCT FROM merged_answer AS differs FROM answers
