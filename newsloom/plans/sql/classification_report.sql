-- Per-class precision, recall and F1 of keyword labels against API categories.
WITH a AS (SELECT file_name, row_in_file, source_type, source, title,
       coalesce(link, url) AS url,
       coalesce(summary, description, selftext, text) AS summary,
       category
FROM landed_items),
t AS (SELECT *, lower(coalesce(title, '') || ' ' ||
                 CASE WHEN source_type IN ('reddit', 'scraping') THEN ''
                      WHEN source_type = 'rss' THEN substring(coalesce(summary, ''), 1, 200)
                      ELSE coalesce(summary, '') END) AS t FROM a),
sc AS (SELECT *,
       len(list_filter(['ai', 'intelligence artificielle', 'tech', 'technolog', 'software', 'app', 'digital', 'cyber', 'robot', 'internet', 'data', 'algorithm', 'startup', 'google', 'apple', 'microsoft', 'meta', 'tesla'], lambda k: contains(t, k))) AS s0,
       len(list_filter(['business', 'market', 'stock', 'économie', 'economy', 'finance', 'bank', 'trade', 'invest', 'company', 'ceo', 'entreprise', 'dollar', 'euro', 'bourse', 'croissance'], lambda k: contains(t, k))) AS s1,
       len(list_filter(['politic', 'government', 'election', 'president', 'minister', 'parlement', 'vote', 'law', 'congress', 'senate', 'diplomacy', 'gouvernement', 'ministre', 'député'], lambda k: contains(t, k))) AS s2,
       len(list_filter(['science', 'research', 'study', 'scientist', 'discover', 'space', 'nasa', 'climat', 'climate', 'environment', 'energy', 'médical', 'health', 'covid', 'vaccine', 'cancer'], lambda k: contains(t, k))) AS s3,
       len(list_filter(['sport', 'football', 'basketball', 'tennis', 'match', 'game', 'player', 'team', 'champion', 'olympic', 'world cup', 'league'], lambda k: contains(t, k))) AS s4,
       len(list_filter(['film', 'movie', 'music', 'actor', 'celebrity', 'hollywood', 'series', 'tv', 'concert', 'album', 'netflix', 'disney'], lambda k: contains(t, k))) AS s5
       FROM t),
labelled AS (SELECT *, CASE WHEN category IS NOT NULL AND category <> '' THEN category
       WHEN s0 >= s1 AND s0 >= s2 AND s0 >= s3 AND s0 >= s4 AND s0 >= s5 AND s0 > 0 THEN 'technology'
       WHEN s1 > s0 AND s1 >= s2 AND s1 >= s3 AND s1 >= s4 AND s1 >= s5 AND s1 > 0 THEN 'business'
       WHEN s2 > s0 AND s2 > s1 AND s2 >= s3 AND s2 >= s4 AND s2 >= s5 AND s2 > 0 THEN 'politics'
       WHEN s3 > s0 AND s3 > s1 AND s3 > s2 AND s3 >= s4 AND s3 >= s5 AND s3 > 0 THEN 'science'
       WHEN s4 > s0 AND s4 > s1 AND s4 > s2 AND s4 > s3 AND s4 >= s5 AND s4 > 0 THEN 'sports'
       WHEN s5 > s0 AND s5 > s1 AND s5 > s2 AND s5 > s3 AND s5 > s4 AND s5 > 0 THEN 'entertainment'
       ELSE 'general' END AS news_type FROM sc),
r AS (SELECT category AS l, news_type AS p FROM labelled WHERE source_type = 'newsapi' AND category IS NOT NULL),
c AS (SELECT l AS class FROM r UNION SELECT p FROM r),
m AS (SELECT class,
        (SELECT count(*) FROM r WHERE l = class AND p = class) AS tp,
        (SELECT count(*) FROM r WHERE p = class AND l <> class) AS fp,
        (SELECT count(*) FROM r WHERE l = class AND p <> class) AS fn FROM c),
pr AS (SELECT class, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM m)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr
