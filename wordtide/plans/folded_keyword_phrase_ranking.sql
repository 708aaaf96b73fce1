-- Four-token phrases led by 'otavio' in text folded to ASCII.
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
, tok AS (
  SELECT string_split(regexp_replace(lower(regexp_replace(strip_accents(regexp_replace(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +', ' ', 'g')), '[^\x00-\x7F]', '', 'g')), ' +$', ''), ' ') AS t
  FROM v WHERE text IS NOT NULL
)
SELECT array_to_string(t[i:i+3], ' ') AS phrase, CAST(count(*) AS BIGINT) AS n
FROM (SELECT t, unnest(range(1, len(t) - 2)) AS i FROM tok)
WHERE t[i] = 'otavio'
GROUP BY 1 ORDER BY n DESC, phrase
