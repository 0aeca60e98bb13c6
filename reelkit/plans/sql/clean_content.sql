-- Mail content without double quotes and outer white space.
WITH parsed AS (
  SELECT file, line_no::INTEGER AS line_no, coalesce(parts[1], '') AS id, coalesce(parts[2], '') AS label,
         coalesce(parts[3], '') AS content
  FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts
        FROM message_lines WHERE line_no > 1)
)
SELECT file, line_no, regexp_replace(replace(content, '"', ''), '^[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS content FROM parsed
