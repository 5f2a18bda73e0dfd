-- Distinct messages of every topic with a non-empty key, key and value as sent.
SELECT DISTINCT topic, "partition", "offset", key, value
FROM topic_messages
WHERE length(key) > 0
