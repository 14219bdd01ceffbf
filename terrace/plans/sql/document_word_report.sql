WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS value FROM documents WHERE text IS NOT NULL),
totals AS (SELECT count(*) AS total_lines, CAST(coalesce(sum(len(regexp_extract_all(value, '[A-Za-z0-9'']+|[\x{4e00}-\x{9fff}]+', 0))), 0) AS BIGINT) AS total_words FROM lines),
top AS (
    SELECT * FROM (
        SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS BIGINT) AS rank, token, count(*) AS count
        FROM (SELECT unnest(list_transform(regexp_extract_all(text, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x))) AS token FROM documents) GROUP BY token
    ) WHERE rank <= 50
)
SELECT rank, token, count, total_lines, total_words FROM top, totals
