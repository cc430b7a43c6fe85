WITH r AS (SELECT CASE WHEN score <= 2 THEN 'low' WHEN score = 3 THEN 'mid' ELSE 'high' END AS class,
                  regexp_extract_all(lower(comment_text), '\p{L}+') AS terms
           FROM (SELECT DISTINCT * FROM reviews) WHERE comment_text IS NOT NULL),
     t AS (SELECT class, terms, unnest(list_distinct(terms)) AS term FROM r),
     n AS (SELECT class, term, len(list_filter(terms, lambda x: x = term)) AS occ FROM t)
SELECT class, term, count(*) AS n_reviews, sum(occ) AS n_occurrences
FROM n GROUP BY class, term HAVING count(*) >= 5
