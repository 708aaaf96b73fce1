-- Totals per analysis and key over the saved count files.
WITH t AS (SELECT regexp_extract(source_file, '(?:^|/)counts/([^/]+)', 1) AS analysis,
                  list_filter(string_split(line, chr(9)), lambda x: x <> '') AS t FROM count_lines),
pairs AS (SELECT analysis, t[2 * i - 1] AS key, t[2 * i] AS c
          FROM (SELECT analysis, t, unnest(range(1, len(t) // 2 + 1)) AS i FROM t))
SELECT analysis, key, CAST(sum(CAST(c AS BIGINT)) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS pairs
FROM pairs WHERE regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
GROUP BY analysis, key ORDER BY analysis, n DESC, key
