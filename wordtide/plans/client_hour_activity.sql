-- Posts per client application (field 6) and written hour 0-23.
WITH f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM post_lines),
p AS (SELECT f[7] AS client,
             regexp_replace(regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +', ' ', 'g') AS ct
      FROM f WHERE f[7] IS NOT NULL AND f[8] IS NOT NULL),
h AS (SELECT client, CASE WHEN regexp_full_match(split_part(string_split(ct, ' ')[4], ':', 1), '[+-]?[0-9]+')
                          THEN TRY_CAST(split_part(string_split(ct, ' ')[4], ':', 1) AS INTEGER) END AS hour
      FROM p)
SELECT client, hour, CAST(count(*) AS BIGINT) AS n FROM h WHERE hour BETWEEN 0 AND 23 GROUP BY 1, 2
