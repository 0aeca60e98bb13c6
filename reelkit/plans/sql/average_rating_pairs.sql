-- Mean rating and row count per (reviewer, movie).
SELECT reviewer, movie, avg(rating::DOUBLE) AS rating, count(*)::BIGINT AS n_rows
FROM review_history
GROUP BY reviewer, movie
