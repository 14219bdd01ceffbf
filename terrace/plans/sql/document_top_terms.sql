SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS BIGINT) AS rank, token, count(*) AS count
    FROM (SELECT unnest(list_transform(regexp_extract_all(text, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x))) AS token FROM documents) GROUP BY token
) WHERE rank <= 50
