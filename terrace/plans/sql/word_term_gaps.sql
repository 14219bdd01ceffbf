SELECT * FROM (
    SELECT file_name, line_no, CAST(len(regexp_extract_all(value, '[A-Za-z0-9'']+|[\x{4e00}-\x{9fff}]+', 0)) AS BIGINT) AS words, CAST(len(list_transform(regexp_extract_all(value, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x))) AS BIGINT) AS terms FROM text_lines
) WHERE words <> terms
