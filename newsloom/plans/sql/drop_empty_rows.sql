-- Rows with at least one non-null data column.
SELECT * FROM landed_items WHERE "source_type" IS NOT NULL OR "source" IS NOT NULL OR "title" IS NOT NULL OR "link" IS NOT NULL OR "url" IS NOT NULL OR "published" IS NOT NULL OR "publishedAt" IS NOT NULL OR "created_utc" IS NOT NULL OR "created_at" IS NOT NULL OR "summary" IS NOT NULL OR "description" IS NOT NULL OR "selftext" IS NOT NULL OR "text" IS NOT NULL OR "content" IS NOT NULL OR "country" IS NOT NULL OR "category" IS NOT NULL OR "subreddit" IS NOT NULL OR "post_type" IS NOT NULL OR "score" IS NOT NULL OR "num_comments" IS NOT NULL OR "author" IS NOT NULL OR "author_id" IS NOT NULL OR "query" IS NOT NULL OR "language" IS NOT NULL OR "retweet_count" IS NOT NULL OR "like_count" IS NOT NULL OR "urlToImage" IS NOT NULL OR "retrieved_date" IS NOT NULL
