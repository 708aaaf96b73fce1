-- Average overall rating per hotel and calendar month of creation.
WITH r AS (
  SELECT line FROM review_lines
  WHERE coalesce(json_valid(line), false) AND try(json_type(line)) = 'OBJECT'
    AND coalesce(len(try(json_keys(line))) = len(list_distinct(try(json_keys(line)))), false)
), f AS (
  SELECT CASE WHEN try(json_type(line, '$.hotelId')) IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(line, '$.hotelId') AS BIGINT) END AS hotel_id,
         CASE WHEN try(json_type(line, '$.ratings.overall')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(line, '$.ratings.overall') AS DOUBLE) END AS rating,
         CASE WHEN try(json_type(line, '$.createdAt')) = 'VARCHAR'
              THEN json_extract_string(line, '$.createdAt') END AS created_at
  FROM r
), d AS (
  SELECT hotel_id, rating,
         CASE WHEN regexp_full_match(created_at,
              '(January|February|March|April|May|June|July|August|September|October|November|December|Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([1-9]|[12][0-9]|3[01]), [0-9]{4}')
              THEN try_strptime(regexp_replace(created_at, '^([A-Za-z]{3})[a-z]* ', '\1 '), '%b %d, %Y') END AS t
  FROM f
)
SELECT hotel_id, CAST(date_trunc('month', t) AS DATE) AS month, CAST(count(*) AS BIGINT) AS reviews,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM d WHERE hotel_id IS NOT NULL AND t IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY 1, 2
