-- Review lines failing each validity check.
WITH r AS (
  SELECT line, coalesce(json_valid(line), false) AND try(json_type(line)) = 'OBJECT'
               AND coalesce(len(try(json_keys(line))) = len(list_distinct(try(json_keys(line)))), false) AS ok
  FROM review_lines
), c AS (
  SELECT ok,
    CASE WHEN ok THEN coalesce(try(json_type(line, '$.text')) <> 'VARCHAR', true) ELSE false END AS t,
    CASE WHEN ok THEN coalesce(try(json_type(line, '$.title')) <> 'VARCHAR', true) ELSE false END AS ti,
    CASE WHEN ok THEN coalesce(try(json_type(line, '$.createdAt')) <> 'VARCHAR', true) ELSE false END AS cr
  FROM r
)
SELECT 'lines' AS "check", CAST(count(*) AS BIGINT) AS n FROM c
UNION ALL SELECT 'not_object', CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) FROM c
UNION ALL SELECT 'text_not_string', CAST(count(*) FILTER (WHERE t) AS BIGINT) FROM c
UNION ALL SELECT 'title_not_string', CAST(count(*) FILTER (WHERE ti) AS BIGINT) FROM c
UNION ALL SELECT 'created_not_string', CAST(count(*) FILTER (WHERE cr) AS BIGINT) FROM c
