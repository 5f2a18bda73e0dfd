-- Top 10 keys of each data topic by records, with share of the topic's records and total.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", key,
           coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages
    WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks') AND length(key) > 0
), per_key AS (
    SELECT topic, key, count(*) AS records, CAST(sum(value) AS BIGINT) AS total FROM records GROUP BY topic, key
), per_topic AS (
    SELECT topic, count(*) AS topic_records FROM records GROUP BY topic
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM per_key
)
SELECT r.topic, CAST(r.rank AS BIGINT) AS rank, r.key, CAST(r.records AS BIGINT) AS records,
       r.records / t.topic_records AS share, r.total
FROM ranked r JOIN per_topic t ON t.topic = r.topic
WHERE r.rank <= 10
