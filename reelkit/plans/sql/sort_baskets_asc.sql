-- Review-id baskets numbered by ascending reviewer.
SELECT row_number() OVER (ORDER BY reviewer)::BIGINT AS pos, reviewer, items FROM (
  SELECT reviewer, list_sort(list(review_id) FILTER (WHERE review_id IS NOT NULL)) AS items
  FROM raw_reviews GROUP BY reviewer
)
