-- Per topic and UTC arrival hour: distinct messages and how far arrival trails the producer time.
WITH messages AS (
    SELECT DISTINCT topic, "partition", "offset", arrival_ts, event_ts FROM topic_messages
), timed AS (
    SELECT topic, epoch_us(arrival_ts) AS arrival, event_ts,
           epoch_us(arrival_ts) - epoch_us(event_ts) AS lateness
    FROM messages
)
SELECT topic,
       to_timestamp((arrival - arrival % 3600000000) / 1000000) AT TIME ZONE 'UTC' AS arrival_hour,
       count(*) AS messages,
       count(*) FILTER (WHERE event_ts IS NULL) AS without_event_ts,
       count(*) FILTER (WHERE lateness < 0) AS ahead_of_arrival,
       count(*) FILTER (WHERE lateness > 60000000) AS late_over_1m,
       count(*) FILTER (WHERE lateness > 600000000) AS late_over_10m,
       count(*) FILTER (WHERE lateness > 3600000000) AS late_over_1h,
       max(lateness) / 1000000.0 AS max_lateness_seconds
FROM timed
GROUP BY topic, 2
