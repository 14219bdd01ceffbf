WITH vocab AS (
    SELECT map_from_entries(list(struct_pack(k := '#' || lower(tag), v := team))) AS m FROM teams
),
per_post AS (
    SELECT row_number() OVER () AS rid,
           list_transform(list_filter(regexp_extract_all(t.text, '(?:^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 1),
                                      lambda x: map_contains(vocab.m, lower(x))),
                          lambda x: vocab.m[lower(x)]) AS teams
    FROM tweets t, vocab
),
occ AS (SELECT rid, unnest(teams) AS team, teams[1] AS first_team FROM per_post WHERE len(teams) > 0)
SELECT team, count(*) AS occurrences, count(DISTINCT rid) AS posts,
       count(DISTINCT CASE WHEN team = first_team THEN rid END) AS first
FROM occ GROUP BY team
