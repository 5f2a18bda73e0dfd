-- Distinct messages of the subscribed topics with their micro-batch.
SELECT DISTINCT topic, "partition", "offset", key, value, CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id
FROM topic_messages
WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks')
