-- Null fraction of every data column and whether it is above 70%.
SELECT "column", null_fraction, null_fraction > 0.70 AS dropped FROM (
UNPIVOT (SELECT
  avg(("source_type" IS NULL)::INT) AS "source_type",
  avg(("source" IS NULL)::INT) AS "source",
  avg(("title" IS NULL)::INT) AS "title",
  avg(("link" IS NULL)::INT) AS "link",
  avg(("url" IS NULL)::INT) AS "url",
  avg(("published" IS NULL)::INT) AS "published",
  avg(("publishedAt" IS NULL)::INT) AS "publishedAt",
  avg(("created_utc" IS NULL)::INT) AS "created_utc",
  avg(("created_at" IS NULL)::INT) AS "created_at",
  avg(("summary" IS NULL)::INT) AS "summary",
  avg(("description" IS NULL)::INT) AS "description",
  avg(("selftext" IS NULL)::INT) AS "selftext",
  avg(("text" IS NULL)::INT) AS "text",
  avg(("content" IS NULL)::INT) AS "content",
  avg(("country" IS NULL)::INT) AS "country",
  avg(("category" IS NULL)::INT) AS "category",
  avg(("subreddit" IS NULL)::INT) AS "subreddit",
  avg(("post_type" IS NULL)::INT) AS "post_type",
  avg(("score" IS NULL)::INT) AS "score",
  avg(("num_comments" IS NULL)::INT) AS "num_comments",
  avg(("author" IS NULL)::INT) AS "author",
  avg(("author_id" IS NULL)::INT) AS "author_id",
  avg(("query" IS NULL)::INT) AS "query",
  avg(("language" IS NULL)::INT) AS "language",
  avg(("retweet_count" IS NULL)::INT) AS "retweet_count",
  avg(("like_count" IS NULL)::INT) AS "like_count",
  avg(("urlToImage" IS NULL)::INT) AS "urlToImage",
  avg(("retrieved_date" IS NULL)::INT) AS "retrieved_date"
FROM landed_items) ON COLUMNS(*) INTO NAME "column" VALUE null_fraction)
