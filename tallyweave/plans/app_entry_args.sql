-- Each launch, its validity and its four settings.
WITH checked AS (
    SELECT *, coalesce(args IS NOT NULL AND len(args) = 4 AND len(list_filter(args, lambda a: a IS NULL)) = 0, false) AS valid
    FROM app_launches
)
SELECT launch_id, valid,
       CASE WHEN valid THEN args[1] END AS brokers,
       CASE WHEN valid THEN list_sort(list_distinct(list_filter(string_split(args[2], ','), lambda t: t <> ''))) END AS topics,
       CASE WHEN valid THEN args[3] END AS store_host,
       CASE WHEN valid THEN args[4] END AS archive_root,
       started_ts AT TIME ZONE 'UTC' AS started_ts, stopped_ts AT TIME ZONE 'UTC' AS stopped_ts
FROM checked
