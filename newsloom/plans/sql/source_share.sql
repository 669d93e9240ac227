-- Count and percentage per source type; known types always listed.
WITH c AS (SELECT coalesce(source_type, 'unknown') AS source_type, count(*) AS n FROM landed_items GROUP BY 1),
k AS (SELECT unnest(['rss', 'newsapi', 'reddit', 'scraping', 'twitter']) AS source_type),
g AS (SELECT coalesce(k.source_type, c.source_type) AS source_type, coalesce(c.n, 0) AS n
      FROM k FULL OUTER JOIN c ON k.source_type = c.source_type),
t AS (SELECT sum(n) AS total FROM g)
SELECT source_type, n::BIGINT AS n, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * n / total END AS pct
FROM g, t ORDER BY n DESC, source_type
