-- Each payload with the smallest catalog name sharing its URL.
WITH p AS (SELECT DISTINCT payload_id, url FROM payloads),
c AS (SELECT url, min(source) AS catalog_source FROM feed_sources GROUP BY url)
SELECT p.payload_id, p.url, c.catalog_source FROM p LEFT JOIN c ON p.url = c.url
