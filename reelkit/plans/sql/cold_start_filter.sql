-- Each candidate score flagged warm when its reviewer and its movie both occur in review_history.
SELECT s.reviewer, s.movie, s.prediction,
       (s.reviewer IN (SELECT reviewer FROM review_history)
        AND s.movie IN (SELECT movie FROM review_history)) AS warm
FROM candidate_scores s
