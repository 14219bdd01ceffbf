SELECT token, file_name, count(*) AS count, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT file_name, line_no, unnest(t) AS token FROM (SELECT file_name, line_no, list_transform(regexp_extract_all(value, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x)) AS t FROM text_lines)) GROUP BY 1, 2
