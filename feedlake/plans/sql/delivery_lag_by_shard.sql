WITH s AS (SELECT DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1) AS shard FROM feed_files),
     d AS (SELECT CAST(t.d AS DATE) AS feed_date
           FROM range(DATE '2023-01-20', DATE '2023-03-01', INTERVAL 1 DAY) AS t(d)),
     f AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS shard,
                  regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.zip$', '') AS k,
                  modification_time
           FROM feed_files WHERE length > 0 AND path LIKE '%.zip'),
     daily AS (SELECT shard, try_cast(k AS DATE) AS feed_date, modification_time FROM f
               WHERE regexp_matches(k, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_cast(k AS DATE) IS NOT NULL),
     x AS (SELECT s.shard, CAST(date_trunc('month', d.feed_date) AS DATE) AS month,
                  CASE WHEN m.modification_time IS NULL THEN 'missing'
                       WHEN m.modification_time < CAST(d.feed_date + 1 AS TIMESTAMP) THEN 'premature'
                       WHEN m.modification_time >= CAST(d.feed_date + 2 AS TIMESTAMP) THEN 'late'
                       ELSE 'on_time' END AS status
           FROM s CROSS JOIN d
           LEFT JOIN daily m ON m.shard = s.shard AND m.feed_date = d.feed_date)
SELECT shard, month, count(*) AS n_expected,
       count(*) FILTER (WHERE status = 'on_time') AS n_on_time,
       count(*) FILTER (WHERE status = 'late') AS n_late,
       count(*) FILTER (WHERE status = 'premature') AS n_premature,
       count(*) FILTER (WHERE status = 'missing') AS n_missing,
       count(*) FILTER (WHERE status = 'on_time') / count(*) AS on_time_share
FROM x GROUP BY shard, month
