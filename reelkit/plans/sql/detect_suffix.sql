-- Every token occurrence with whether it ends in a lowercase 's' and its stem.
WITH parsed AS (
  SELECT file, line_no::INTEGER AS line_no, coalesce(parts[1], '') AS id, coalesce(parts[2], '') AS label,
         coalesce(parts[3], '') AS content
  FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts
        FROM message_lines WHERE line_no > 1)
), tok AS (
  SELECT file, line_no, regexp_extract_all(regexp_replace(replace(content, '"', ''), '^[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{L}\p{N}_]+') AS tokens FROM parsed
), flat AS (
  SELECT file, line_no, unnest(generate_series(1, len(tokens)))::INTEGER AS pos, unnest(tokens) AS token FROM tok
)
SELECT file, line_no, pos, token, suffix(token, 's') AS has_suffix,
       CASE WHEN suffix(token, 's') THEN left(token, length(token) - 1) END AS stem
FROM flat
