-- Each crawled reviewer's review ids, repeats kept, ascending.
SELECT reviewer, list_sort(list(review_id) FILTER (WHERE review_id IS NOT NULL)) AS items
FROM raw_reviews GROUP BY reviewer
