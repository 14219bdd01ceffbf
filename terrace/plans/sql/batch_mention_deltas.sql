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
enriched AS (
    SELECT tagged.*, hits[1] AS matched_hashtag, m[lower(hits[1])] AS team,
           coalesce(nullif(country, ''), '--') AS country_key
    FROM tagged WHERE len(hits) > 0
)
SELECT file_name, team, country_key AS country, count(*) AS mentions FROM enriched GROUP BY 1, 2, 3
