-- Codes shared by two or more distinct review ids or reviewer names.
WITH v AS (
  SELECT DISTINCT 'review_id' AS field, review_id AS value FROM raw_reviews WHERE review_id IS NOT NULL
  UNION
  SELECT DISTINCT 'reviewer' AS field, reviewer AS value FROM raw_reviews WHERE reviewer IS NOT NULL
), c AS (
  SELECT field, value, (('0x' || substr(md5(value), 1, 15))::BIGINT % 100000000)::INTEGER AS code FROM v
)
SELECT field, code, count(*)::BIGINT AS n_values, list_sort(list(value)) AS "values"
FROM c GROUP BY field, code HAVING count(*) >= 2
