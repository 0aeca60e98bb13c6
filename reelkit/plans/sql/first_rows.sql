-- The ten complete-row movie baskets with the greatest reviewer ids.
SELECT pos::INTEGER AS pos, reviewer, movies FROM (
  SELECT row_number() OVER (ORDER BY reviewer DESC) AS pos, reviewer, movies FROM (
    SELECT reviewer, list_sort(list(DISTINCT movie)) AS movies FROM review_history
    WHERE review_id IS NOT NULL AND reviewer IS NOT NULL AND movie IS NOT NULL AND rating IS NOT NULL
      AND review_summary IS NOT NULL AND review_date IS NOT NULL AND spoiler_tag IS NOT NULL AND helpful IS NOT NULL
    GROUP BY reviewer
  )
) WHERE pos <= 10
