SELECT file_name, line_no, line FROM (
    SELECT file_name, line_no, lower(regexp_replace(value, '[^\x{4e00}-\x{9fff}A-Za-z0-9''\t\n\x0B\f\r ]', ' ', 'g')) AS line
    FROM text_lines
) WHERE length(line) > 0
