-- The latest fetch of every review id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY scraped_at DESC) AS rn FROM raw_reviews
) WHERE rn = 1
