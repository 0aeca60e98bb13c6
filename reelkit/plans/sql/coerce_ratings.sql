-- Each crawled rating as text, as an integer (0 when missing) and whether it is valid.
WITH t AS (
  SELECT *, regexp_replace(rating, '^[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS rating_text FROM raw_reviews
), p AS (
  SELECT *, CASE WHEN regexp_full_match(rating_text, '[+-]?[0-9]+') THEN TRY_CAST(rating_text AS INTEGER) END AS parsed FROM t
)
SELECT review_id, source_file, scraped_at, rating AS raw,
       CASE WHEN rating IS NULL THEN 0 ELSE parsed END AS rating,
       (rating IS NULL OR parsed IS NOT NULL) AS valid
FROM p
