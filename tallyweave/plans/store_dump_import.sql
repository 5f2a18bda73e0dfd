-- View rows and markers of the store dump; other prefixes dropped.
WITH known AS (
    SELECT redis_key, redis_value,
           substr(redis_key, 1, strpos(redis_key, '::') - 1) AS view,
           substr(redis_key, strpos(redis_key, '::') + 2) AS rest
    FROM store_dump
    WHERE starts_with(redis_key, 'BView::') OR starts_with(redis_key, 'RTView1::') OR starts_with(redis_key, 'RTView2::')
), marked AS (
    SELECT *, view IN ('RTView1', 'RTView2') AND rest = 'active' AS is_marker FROM known
), valued AS (
    SELECT *, CASE WHEN NOT is_marker AND regexp_full_match(redis_value, '[+-]?[0-9]+')
                   THEN TRY_CAST(redis_value AS BIGINT) END AS total
    FROM marked
)
SELECT redis_key, view, CASE WHEN is_marker THEN NULL ELSE rest END AS key, total, is_marker,
       total IS NOT NULL OR is_marker AS accepted
FROM valued
