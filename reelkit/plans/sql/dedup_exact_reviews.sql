-- Each distinct crawled record once.
SELECT DISTINCT * FROM raw_reviews
