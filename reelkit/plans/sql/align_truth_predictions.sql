-- Mean known rating beside the cleaned mean prediction, per matched (reviewer, movie).
WITH truth AS (
  SELECT reviewer, movie, avg(rating::DOUBLE) AS rating FROM review_history GROUP BY 1, 2
), preds AS (
  SELECT reviewer, movie, avg(prediction::DOUBLE) AS prediction
  FROM (SELECT DISTINCT reviewer, movie, prediction FROM candidate_scores)
  WHERE prediction IS NOT NULL AND NOT isnan(prediction)
  GROUP BY 1, 2
)
SELECT t.reviewer, t.movie, t.rating, p.prediction
FROM truth t JOIN preds p ON t.reviewer = p.reviewer AND t.movie = p.movie
