-- One row per fingerprint (rows without title and link: per identical data), earliest arrival.
WITH l AS (SELECT *, coalesce(link, url) AS u, coalesce(summary, description, selftext, text) AS s,
                  CASE source_type WHEN 'rss' THEN 0 WHEN 'newsapi' THEN 1 WHEN 'twitter' THEN 2
                           WHEN 'reddit' THEN 3 WHEN 'scraping' THEN 4 ELSE 5 END AS prio FROM landed_items),
h AS (SELECT *, md5(CASE WHEN source_type = 'twitter' THEN coalesce(s, '')
                        ELSE coalesce(title, '') || coalesce(u, '') END) AS content_hash FROM l),
keyed AS (
  SELECT content_hash, file_name, row_in_file, source_type,
         row_number() OVER (PARTITION BY content_hash ORDER BY file_name, prio, row_in_file) AS rn
  FROM h WHERE title IS NOT NULL OR u IS NOT NULL
  UNION ALL
  SELECT content_hash, file_name, row_in_file, source_type,
         row_number() OVER (PARTITION BY "source_type", "source", "title", "link", "url", "published", "publishedAt", "created_utc", "created_at", "summary", "description", "selftext", "text", "content", "country", "category", "subreddit", "post_type", "score", "num_comments", "author", "author_id", "query", "language", "retweet_count", "like_count", "urlToImage", "retrieved_date" ORDER BY file_name, prio, row_in_file) AS rn
  FROM h WHERE title IS NULL AND u IS NULL)
SELECT content_hash, file_name, row_in_file, source_type FROM keyed WHERE rn = 1
