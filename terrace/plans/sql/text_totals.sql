SELECT count(*) AS total_lines, CAST(coalesce(sum(len(regexp_extract_all(value, '[A-Za-z0-9'']+|[\x{4e00}-\x{9fff}]+', 0))), 0) AS BIGINT) AS total_words FROM text_lines
