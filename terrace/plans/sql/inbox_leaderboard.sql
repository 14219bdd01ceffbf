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
vocab AS (SELECT map_from_entries(list(struct_pack(k := '#' || lower(tag), v := team))) AS m FROM teams),
tagged AS (
    SELECT p.*, list_filter(regexp_extract_all(p.text, '(?:^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 1),
                            lambda x: map_contains(vocab.m, lower(x))) AS hits, vocab.m AS m
    FROM parsed p, vocab
),
enriched AS (SELECT m[lower(hits[1])] AS team, coalesce(country, '--') AS country FROM tagged WHERE len(hits) > 0)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, team, country) AS BIGINT) AS rank, team, country, count(*) AS mentions
FROM enriched GROUP BY team, country
