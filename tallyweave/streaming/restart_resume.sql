-- Totals per key over every record read while the launches ran, counted once.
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
)
SELECT key, CAST(sum(value) AS BIGINT) AS total
FROM records
GROUP BY key
