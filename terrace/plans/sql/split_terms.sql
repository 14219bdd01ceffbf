SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS term_index, unnest(t) AS token
FROM (SELECT file_name, line_no, list_transform(regexp_extract_all(value, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x)) AS t FROM text_lines)
