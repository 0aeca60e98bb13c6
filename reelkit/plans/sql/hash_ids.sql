-- The MD5 code of every distinct review id and reviewer name.
WITH v AS (
  SELECT DISTINCT 'review_id' AS field, review_id AS value FROM raw_reviews WHERE review_id IS NOT NULL
  UNION
  SELECT DISTINCT 'reviewer' AS field, reviewer AS value FROM raw_reviews WHERE reviewer IS NOT NULL
)
SELECT field, value, (('0x' || substr(md5(value), 1, 15))::BIGINT % 100000000)::INTEGER AS code FROM v
