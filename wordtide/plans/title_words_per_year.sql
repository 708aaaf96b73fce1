-- Title words per four-digit creation year.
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
, y AS (SELECT title, string_split(regexp_replace(created_at, ' +$', ''), ' ')[3] AS y FROM f
        WHERE title IS NOT NULL AND created_at IS NOT NULL)
SELECT CAST(y AS INTEGER) AS year, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT y, unnest(string_split(lower(title), ' ')) AS word FROM y WHERE regexp_full_match(y, '[0-9]{4}'))
WHERE regexp_full_match(word, '[a-z]+')
GROUP BY 1, 2 ORDER BY year, n DESC, word
