-- Records and their total per hour of the event (of arrival where none was sent), topic and key.
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", epoch_us(coalesce(event_ts, arrival_ts)) AS happened, key,
           coalesce(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 1) AS value
    FROM topic_messages
    WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks') AND length(key) > 0
)
SELECT make_timestamptz(CAST(floor(happened / 3600000000) AS BIGINT) * 3600000000) AS hour, topic, key,
       count(*) AS records, CAST(sum(value) AS BIGINT) AS total
FROM records GROUP BY ALL
