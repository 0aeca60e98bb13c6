-- Preprocessed text: tokens, stop words removed, one final 's' stripped, single spaces.
WITH parsed AS (
  SELECT file, line_no::INTEGER AS line_no, coalesce(parts[1], '') AS id, coalesce(parts[2], '') AS label,
         coalesce(parts[3], '') AS content
  FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts
        FROM message_lines WHERE line_no > 1)
)
SELECT file, line_no, array_to_string(list_transform(
         list_filter(regexp_extract_all(regexp_replace(replace(content, '"', ''), '^[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\p{L}\p{N}_]+'),
                     lambda t: NOT list_contains(sw.words, t)),
         lambda t: CASE WHEN suffix(t, 's') THEN left(t, length(t) - 1) ELSE t END), ' ') AS processed FROM parsed, (SELECT list(DISTINCT word) AS words FROM stop_words) sw
