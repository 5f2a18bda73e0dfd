-- Keys that do not survive '(key,1)' written to and read from the text archive.
WITH keys AS (
    SELECT DISTINCT key FROM topic_messages
    WHERE topic IN ('word_tally', 'page_hits', 'sensor_ticks') AND length(key) > 0
), reloaded AS (
    SELECT key, string_split(regexp_replace(replace(replace('(' || key || ',1)', '(', ''), ')', ''), ',+$', ''), ',') AS f
    FROM keys
), outcomes AS (
    SELECT key, f[1] AS first_field,
           CASE WHEN contains(key, chr(10)) OR contains(key, chr(13)) THEN 'split'
                WHEN NOT (len(f) = 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')) THEN 'rejected'
                WHEN f[1] <> key THEN 'changed' END AS outcome
    FROM reloaded
)
SELECT key, outcome, CASE WHEN outcome = 'changed' THEN first_field END AS roundtrip_key
FROM outcomes
WHERE outcome IS NOT NULL
