-- Records of messages that arrived while no valid launch read their topic, per key.
WITH launches AS (
    SELECT started_ts, stopped_ts, unnest(list_distinct(string_split(args[2], ','))) AS topic
    FROM app_launches
    WHERE coalesce(args IS NOT NULL AND len(args) = 4 AND len(list_filter(args, lambda a: a IS NULL)) = 0, false)
), missed AS (
    SELECT DISTINCT topic, "partition", "offset", key,
           coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages m
    WHERE length(key) > 0 AND topic IN (SELECT topic FROM launches)
      AND NOT EXISTS (SELECT 1 FROM launches l WHERE l.topic = m.topic AND l.started_ts <= m.arrival_ts
                      AND (l.stopped_ts IS NULL OR m.arrival_ts < l.stopped_ts))
)
SELECT key, count(*) AS missed_records, CAST(sum(value) AS BIGINT) AS missed_total FROM missed GROUP BY key
