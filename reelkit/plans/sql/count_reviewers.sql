-- Distinct reviewers among the rows with no null column.
SELECT count(DISTINCT reviewer)::BIGINT AS n_reviewers FROM review_history
WHERE review_id IS NOT NULL AND reviewer IS NOT NULL AND movie IS NOT NULL AND rating IS NOT NULL
  AND review_summary IS NOT NULL AND review_date IS NOT NULL AND spoiler_tag IS NOT NULL AND helpful IS NOT NULL
