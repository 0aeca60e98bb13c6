-- The label field of each mail line and 1 when it is exactly 'spam'.
WITH parsed AS (
  SELECT file, line_no::INTEGER AS line_no, coalesce(parts[1], '') AS id, coalesce(parts[2], '') AS label,
         coalesce(parts[3], '') AS content
  FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts
        FROM message_lines WHERE line_no > 1)
)
SELECT file, line_no, label AS raw_label, CASE WHEN label = 'spam' THEN 1 ELSE 0 END AS label FROM parsed
