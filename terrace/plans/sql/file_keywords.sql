WITH counts AS (
    SELECT file_name, token, count(*) AS count
    FROM (SELECT file_name, unnest(t) AS token FROM (SELECT file_name, line_no, list_transform(regexp_extract_all(value, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x)) AS t FROM text_lines)) GROUP BY 1, 2
),
scored AS (
    SELECT *, round(count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY token)), 6) AS score
    FROM counts
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, token) AS rank, token, count, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
