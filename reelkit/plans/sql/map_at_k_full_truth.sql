-- MAP at k = 100 dividing by all of a reviewer's movies.
WITH preds AS (
  SELECT reviewer, movie, avg(prediction::DOUBLE) AS prediction
  FROM (SELECT DISTINCT reviewer, movie, prediction FROM candidate_scores)
  WHERE prediction IS NOT NULL AND NOT isnan(prediction)
  GROUP BY 1, 2
), ranked AS (
  SELECT reviewer, movie, row_number() OVER (PARTITION BY reviewer ORDER BY prediction DESC, movie ASC) AS rnk
  FROM preds QUALIFY rnk <= 100
), g AS (
  SELECT DISTINCT reviewer, movie FROM review_history
), sizes AS (
  SELECT reviewer, count(*) AS n_truth FROM g GROUP BY 1
), hits AS (
  SELECT r.reviewer, r.rnk, CASE WHEN g.movie IS NULL THEN 0 ELSE 1 END AS hit
  FROM ranked r LEFT JOIN g ON r.reviewer = g.reviewer AND r.movie = g.movie
), running AS (
  SELECT reviewer, rnk, hit,
         sum(hit) OVER (PARTITION BY reviewer ORDER BY rnk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
  FROM hits
), per_user AS (
  SELECT reviewer, sum(hit) AS hits,
         sum(CASE WHEN hit = 1 THEN h::DOUBLE / rnk ELSE 0 END) AS ap_sum,
         sum(CASE WHEN hit = 1 THEN 1 / log2(rnk + 1) ELSE 0 END) AS dcg
  FROM running GROUP BY 1
), ideal AS (
  SELECT i AS n, sum(1 / log2(i + 1)) OVER (ORDER BY i) AS idcg FROM range(1, 101) t(i)
), joined AS (
  SELECT u.*, s.n_truth, least(s.n_truth, 100) AS m FROM per_user u JOIN sizes s USING (reviewer)
)
SELECT avg(ap_sum / n_truth) AS map_at_k
FROM joined JOIN ideal ON joined.m = ideal.n
