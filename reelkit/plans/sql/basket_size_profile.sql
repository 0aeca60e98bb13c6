-- Number of reviewers per basket size (distinct non-null movies).
SELECT size, count(*)::BIGINT AS n_baskets FROM (
  SELECT reviewer, count(DISTINCT movie)::INTEGER AS size FROM review_history GROUP BY reviewer
) GROUP BY size
