-- Every crawled row with MD5-coded ids, the trimmed integer rating (0 when missing, null when malformed), no body.
WITH t AS (
  SELECT *, regexp_replace(rating, '^[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS rating_text FROM raw_reviews
)
SELECT (('0x' || substr(md5(review_id), 1, 15))::BIGINT % 100000000)::INTEGER AS review_id,
       (('0x' || substr(md5(reviewer), 1, 15))::BIGINT % 100000000)::INTEGER AS reviewer,
       movie,
       CASE WHEN rating IS NULL THEN 0
            WHEN regexp_full_match(rating_text, '[+-]?[0-9]+') THEN TRY_CAST(rating_text AS INTEGER) END AS rating,
       review_summary, review_date, spoiler_tag::INTEGER AS spoiler_tag, helpful
FROM t
