-- Post lines failing each validity check.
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
SELECT * FROM (
  SELECT 'lines' AS "check", CAST(count(*) AS BIGINT) AS n FROM v
  UNION ALL SELECT 'no_text', CAST(count(*) FILTER (WHERE text IS NULL) AS BIGINT) FROM v
  UNION ALL SELECT 'no_time', CAST(count(*) FILTER (WHERE created_at IS NULL OR len(string_split(ct, ' ')) < 4) AS BIGINT) FROM v
  UNION ALL SELECT 'bad_hour', CAST(count(*) FILTER (WHERE created_at IS NOT NULL AND len(string_split(ct, ' ')) >= 4
                                               AND NOT coalesce(hour BETWEEN 0 AND 23, false)) AS BIGINT) FROM v
  UNION ALL SELECT 'no_label', CAST(count(*) FILTER (WHERE day_label IS NULL) AS BIGINT) FROM v)
