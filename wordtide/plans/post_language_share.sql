-- Posts per language code and day label, with the day's share.
WITH f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM post_lines),
c AS (SELECT f[9] AS day_label, f[5] AS lang, CAST(count(*) AS BIGINT) AS posts FROM f
      WHERE f[9] IS NOT NULL AND f[5] IS NOT NULL GROUP BY 1, 2)
SELECT day_label, lang, posts, posts / sum(posts) OVER (PARTITION BY day_label) AS share FROM c
