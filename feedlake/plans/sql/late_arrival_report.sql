WITH f AS (SELECT path, modification_time,
                  regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.zip$', '') AS key
           FROM feed_files WHERE length > 0 AND path LIKE '%.zip'),
     d AS (SELECT *, CASE WHEN regexp_matches(key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                          THEN try_cast(key AS DATE) END AS feed_date FROM f),
     t AS (SELECT *, CAST(feed_date + 1 AS TIMESTAMP) AS due, CAST(feed_date + 2 AS TIMESTAMP) AS deadline
           FROM d WHERE feed_date IS NOT NULL)
SELECT path AS archive_path, feed_date, modification_time,
       CASE WHEN modification_time >= deadline THEN 'late' ELSE 'premature' END AS status,
       (epoch_us(modification_time) - epoch_us(due)) / 3600000000.0 AS delay_hours
FROM t WHERE modification_time >= deadline OR modification_time < due
