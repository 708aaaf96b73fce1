-- (day of month, hashtag) occurrences, days matched as the strings '1' to '30'.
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
SELECT CAST(day AS INTEGER) AS day, hashtag, CAST(count(*) AS BIGINT) AS n
FROM (SELECT string_split(ct, ' ')[3] AS day,
             unnest(regexp_extract_all(lower(text), '#[a-z0-9]+')) AS hashtag
      FROM v WHERE text IS NOT NULL AND created_at IS NOT NULL)
WHERE day IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17',
              '18','19','20','21','22','23','24','25','26','27','28','29','30')
GROUP BY day, hashtag ORDER BY n DESC, CAST(day AS INTEGER)::VARCHAR || ' ' || hashtag
