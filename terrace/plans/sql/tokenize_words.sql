SELECT file_name, line_no, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS token
FROM (SELECT file_name, line_no, regexp_extract_all(value, '[A-Za-z0-9'']+|[\x{4e00}-\x{9fff}]+', 0) AS w FROM text_lines)
