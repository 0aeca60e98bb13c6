-- Each reviewer's distinct movies, ascending.
SELECT reviewer, list_sort(list(DISTINCT movie) FILTER (WHERE movie IS NOT NULL)) AS movies
FROM review_history GROUP BY reviewer
