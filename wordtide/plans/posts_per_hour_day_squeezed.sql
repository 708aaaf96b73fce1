-- Posts per written hour (time spaces collapsed) and day label.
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
SELECT hour, day_label, CAST(count(*) AS BIGINT) AS n
FROM v WHERE created_at IS NOT NULL AND day_label IS NOT NULL AND hour BETWEEN 0 AND 23
GROUP BY hour, day_label ORDER BY hour::VARCHAR || ' hora(s) do dia ' || day_label
