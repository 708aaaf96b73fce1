-- Every saved (key, count) pair with a valid 64-bit count, by descending count.
WITH t AS (SELECT list_filter(string_split(line, chr(9)), lambda x: x <> '') AS t FROM count_lines),
pairs AS (SELECT t[2 * i - 1] AS key, t[2 * i] AS c FROM (SELECT t, unnest(range(1, len(t) // 2 + 1)) AS i FROM t))
SELECT key, CAST(c AS BIGINT) AS n FROM pairs
WHERE regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL
ORDER BY n DESC, key
