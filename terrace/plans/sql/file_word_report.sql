WITH totals AS (
    SELECT file_name, count(*) AS total_lines, CAST(coalesce(sum(len(regexp_extract_all(value, '[A-Za-z0-9'']+|[\x{4e00}-\x{9fff}]+', 0))), 0) AS BIGINT) AS total_words
    FROM text_lines GROUP BY 1
),
top AS (
    SELECT * FROM (
        SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, token) AS BIGINT) AS rank,
               token, count(*) AS count
        FROM (SELECT file_name, unnest(list_transform(regexp_extract_all(value, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x))) AS token FROM text_lines) GROUP BY file_name, token
    ) WHERE rank <= 50
)
SELECT file_name, rank, token, count, total_lines, total_words FROM top JOIN totals USING (file_name)
