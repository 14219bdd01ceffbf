SELECT token, count(DISTINCT file_name) AS files, count(*) AS count
FROM (SELECT file_name, unnest(list_transform(regexp_extract_all(value, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x))) AS token FROM text_lines) GROUP BY 1
