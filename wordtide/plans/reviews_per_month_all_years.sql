-- Reviews per four-digit year and month token.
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
, tok AS (SELECT string_split(regexp_replace(created_at, ' +$', ''), ' ') AS t FROM f WHERE created_at IS NOT NULL)
SELECT CAST(t[3] AS INTEGER) AS year, t[1] AS month, CAST(count(*) AS BIGINT) AS n
FROM tok WHERE regexp_full_match(t[3], '[0-9]{4}')
GROUP BY 1, 2 ORDER BY CAST(t[3] AS INTEGER)::VARCHAR || ' ' || t[1]
