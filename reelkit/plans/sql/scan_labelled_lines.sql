-- id, label text and content of every non-header mail line, tab split, one trailing CR removed.
WITH parsed AS (
  SELECT file, line_no::INTEGER AS line_no, coalesce(parts[1], '') AS id, coalesce(parts[2], '') AS label,
         coalesce(parts[3], '') AS content
  FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts
        FROM message_lines WHERE line_no > 1)
)
SELECT file, line_no, id, label, content FROM parsed
