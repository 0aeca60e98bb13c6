-- R^2 over matched pairs.
SELECT r2 FROM (
WITH truth AS (
  SELECT reviewer, movie, avg(rating::DOUBLE) AS rating FROM review_history GROUP BY 1, 2
), preds AS (
  SELECT reviewer, movie, avg(prediction::DOUBLE) AS prediction
  FROM (SELECT DISTINCT reviewer, movie, prediction FROM candidate_scores)
  WHERE prediction IS NOT NULL AND NOT isnan(prediction)
  GROUP BY 1, 2
), pairs AS (
  SELECT t.rating AS y, t.rating - p.prediction AS e
  FROM truth t JOIN preds p ON t.reviewer = p.reviewer AND t.movie = p.movie
), s AS (
  SELECT count(*) AS n, avg(e * e) AS mse, avg(abs(e)) AS mae, var_pop(e) AS var_e, var_pop(y) AS var_y FROM pairs
)
SELECT sqrt(mse) AS rmse, mae,
       CASE WHEN var_y > 0 THEN 1 - mse / var_y END AS r2,
       CASE WHEN var_y > 0 THEN 1 - var_e / var_y END AS explained_variance,
       n::BIGINT AS n_pairs
FROM s
)
