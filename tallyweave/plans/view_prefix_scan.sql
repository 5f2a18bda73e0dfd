-- Store entries of view RTView1 by exact prefix.
SELECT redis_key, redis_value
FROM store_dump
WHERE starts_with(redis_key, 'RTView1::')
