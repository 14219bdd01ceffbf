WITH vocab AS (
    SELECT map_from_entries(list(struct_pack(k := '#' || lower(tag), v := team))) AS m FROM teams
),
tagged AS (
    SELECT t.*,
           list_filter(regexp_extract_all(t.text, '(?:^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 1),
                       lambda x: map_contains(vocab.m, lower(x))) AS hits,
           vocab.m AS m
    FROM tweets t, vocab
),
posts AS (
    SELECT DISTINCT m[lower(hits[1])] AS team, id, timestamp, "user", text, country,
           md5(concat_ws('|', coalesce(CAST(id AS VARCHAR), '~'), coalesce(timestamp, '~'), coalesce("user", '~'), text,
                         coalesce(country, '~'))) AS hash
    FROM tagged WHERE len(hits) > 0
)
SELECT team, row_number() OVER (PARTITION BY team ORDER BY hash) AS place, id, timestamp, "user", text, country
FROM posts QUALIFY place <= 100
