-- Posts using each pair of different hashtags together.
WITH f AS (
  SELECT line_id, source_file, line_no, arrived_at,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM post_lines
), p AS (
  SELECT *, f[2] AS text, f[8] AS created_at, f[9] AS day_label, f[4] AS author_id, f[3] AS handle,
         regexp_replace(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +', ' ', 'g') AS ct,
         regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ct_trim
  FROM f
), v AS (
  SELECT *,
    CASE WHEN regexp_full_match(split_part(string_split(ct, ' ')[4], ':', 1), '[+-]?[0-9]+')
         THEN TRY_CAST(split_part(string_split(ct, ' ')[4], ':', 1) AS INTEGER) END AS hour,
    CASE WHEN regexp_full_match(split_part(string_split(ct_trim, ' ')[4], ':', 1), '[+-]?[0-9]+')
         THEN TRY_CAST(split_part(string_split(ct_trim, ' ')[4], ':', 1) AS INTEGER) END AS hour_trim
  FROM p
)
, tags AS (
  SELECT DISTINCT line_id, unnest(regexp_extract_all(lower(text), '#[a-z0-9]+')) AS tag
  FROM v WHERE text IS NOT NULL AND created_at IS NOT NULL AND hour BETWEEN 0 AND 23
)
SELECT a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS posts
FROM tags a JOIN tags b ON a.line_id = b.line_id AND a.tag < b.tag
GROUP BY 1, 2
