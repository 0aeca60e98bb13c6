-- Crawled rows without summary, spoiler flag, body and votes.
SELECT review_id, reviewer, movie, rating, review_date, source_file, scraped_at FROM raw_reviews
