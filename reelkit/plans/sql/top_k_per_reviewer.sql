-- Each reviewer's hundred best cleaned predictions, ties by movie, ranked from 1.
WITH preds AS (
  SELECT reviewer, movie, avg(prediction::DOUBLE) AS prediction
  FROM (SELECT DISTINCT reviewer, movie, prediction FROM candidate_scores)
  WHERE prediction IS NOT NULL AND NOT isnan(prediction)
  GROUP BY 1, 2
)
SELECT reviewer, rank::INTEGER AS rank, movie, prediction FROM (
  SELECT reviewer, movie, prediction,
         row_number() OVER (PARTITION BY reviewer ORDER BY prediction DESC, movie ASC) AS rank
  FROM preds
) WHERE rank <= 100
