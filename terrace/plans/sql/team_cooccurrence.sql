WITH vocab AS (
    SELECT map_from_entries(list(struct_pack(k := '#' || lower(tag), v := team))) AS m FROM teams
),
per_post AS (
    SELECT row_number() OVER () AS rid,
           list_distinct(list_transform(list_filter(regexp_extract_all(t.text, '(?:^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 1),
                                                    lambda x: map_contains(vocab.m, lower(x))),
                                        lambda x: vocab.m[lower(x)])) AS teams
    FROM tweets t, vocab
),
named AS (SELECT rid, unnest(teams) AS team FROM per_post)
SELECT a.team AS team_a, b.team AS team_b, count(*) AS posts
FROM named a JOIN named b ON a.rid = b.rid AND a.team < b.team
GROUP BY 1, 2
