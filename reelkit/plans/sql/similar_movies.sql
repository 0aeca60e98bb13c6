-- The ten movies whose reviewers overlap most with those of each movie.
WITH pairs AS (
    SELECT DISTINCT reviewer, movie FROM review_history WHERE reviewer IS NOT NULL AND movie IS NOT NULL
), sizes AS (
    SELECT movie, count(*) AS n FROM pairs GROUP BY movie
), shared AS (
    SELECT a.movie AS movie, b.movie AS similar_movie, count(*) AS shared
    FROM pairs a JOIN pairs b ON a.reviewer = b.reviewer AND a.movie <> b.movie
    GROUP BY 1, 2
), scored AS (
    SELECT s.*, s.shared / (a.n + b.n - s.shared)::DOUBLE AS score
    FROM shared s JOIN sizes a ON a.movie = s.movie JOIN sizes b ON b.movie = s.similar_movie
)
SELECT movie,
       row_number() OVER (PARTITION BY movie ORDER BY score DESC, shared DESC, similar_movie)::INT AS rank,
       similar_movie, shared, score
FROM scored
QUALIFY rank <= 10
