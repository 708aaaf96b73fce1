-- Alphabetic-led four-token phrases of review bodies.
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
, tok AS (SELECT string_split(regexp_replace(lower(text), ' +$', ''), ' ') AS t FROM f WHERE text IS NOT NULL)
SELECT array_to_string(t[i:i+3], ' ') AS phrase, CAST(count(*) AS BIGINT) AS n
FROM (SELECT t, unnest(range(1, len(t) - 2)) AS i FROM tok)
WHERE regexp_full_match(t[i], '[a-z]+')
GROUP BY 1 ORDER BY n DESC, phrase
