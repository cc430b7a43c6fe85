WITH r AS (SELECT *, epoch_us(answered_at) - epoch_us(created_at) AS us FROM (SELECT DISTINCT * FROM reviews))
SELECT score, count(*) AS n_reviews, count(answered_at) AS n_answered,
       avg(us / 3600000000.0) AS avg_hours,
       count(*) FILTER (WHERE us <= 24 * 3600000000) / count(*) AS within_24h_share
FROM r GROUP BY score
