WITH stripped AS (
    SELECT file_name, line_no, line,
           CASE WHEN line_no = 1 AND starts_with(regexp_replace(line, '\r$', ''), chr(65279))
                THEN substr(regexp_replace(line, '\r$', ''), 2)
                ELSE regexp_replace(line, '\r$', '') END AS clean
    FROM inbox_lines
),
records AS (
    SELECT *, (length(clean) - length(replace(clean, '"', ''))) % 2 = 0 AS balanced,
           list_transform(regexp_extract_all(clean || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                         THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
    FROM stripped
    WHERE clean <> '' AND clean <> 'id,timestamp,user,text,country'
),
parsed AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INTEGER) END AS id,
           nullif(fields[2], '') AS timestamp, nullif(fields[3], '') AS "user",
           nullif(fields[4], '') AS text, nullif(fields[5], '') AS country
    FROM records WHERE balanced
),
flagged AS (
    SELECT file_name, line_no, line,
           CASE WHEN NOT balanced THEN ['unbalanced_quotes']
                ELSE list_filter([
                    CASE WHEN len(fields) < 5 THEN 'missing_fields' END,
                    CASE WHEN len(fields) > 5 THEN 'extra_fields' END,
                    CASE WHEN fields[1] <> '' AND (NOT regexp_full_match(fields[1], '[+-]?[0-9]+')
                                                   OR TRY_CAST(fields[1] AS INTEGER) IS NULL) THEN 'bad_id' END
                ], lambda r: r IS NOT NULL) END AS reasons
    FROM records
)
SELECT * FROM flagged WHERE len(reasons) > 0
