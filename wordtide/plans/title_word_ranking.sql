-- Alphabetic words of review titles.
WITH r AS (
  SELECT line_id, line FROM review_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND len(json_keys(line)) = len(list_distinct(json_keys(line)))
), f AS (
  SELECT line_id,
    CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
    CASE WHEN json_type(line, '$.text') = 'VARCHAR' THEN json_extract_string(line, '$.text') END AS text,
    CASE WHEN json_type(line, '$.createdAt') = 'VARCHAR' THEN json_extract_string(line, '$.createdAt') END AS created_at
  FROM r
)
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(string_split(lower(title), ' ')) AS word FROM f WHERE title IS NOT NULL)
WHERE regexp_full_match(word, '[a-z]+')
GROUP BY word ORDER BY n DESC, word
