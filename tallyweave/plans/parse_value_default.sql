-- Distinct keyed messages; value is the strict 32-bit integer or else 1.
SELECT DISTINCT topic, "partition", "offset", key,
       coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
FROM topic_messages
WHERE length(key) > 0
