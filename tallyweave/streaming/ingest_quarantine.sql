-- Messages whose own value is not what is counted for them, with the first reason that applies.
SELECT DISTINCT topic, "partition", "offset", key, value, reason
FROM (
    SELECT *, CASE WHEN key IS NULL OR key = '' THEN 'no_key'
                   WHEN value IS NULL OR value = '' THEN 'no_value'
                   WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN CASE WHEN TRY_CAST(value AS INTEGER) IS NULL THEN 'out_of_range' END
                   ELSE 'not_integer' END AS reason
    FROM topic_messages WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks')
)
WHERE reason IS NOT NULL
