-- Distinct combinations of all data columns.
SELECT DISTINCT "source_type", "source", "title", "link", "url", "published", "publishedAt", "created_utc", "created_at", "summary", "description", "selftext", "text", "content", "country", "category", "subreddit", "post_type", "score", "num_comments", "author", "author_id", "query", "language", "retweet_count", "like_count", "urlToImage", "retrieved_date" FROM landed_items
