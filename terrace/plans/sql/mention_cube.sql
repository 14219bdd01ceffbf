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
mentions AS (
    SELECT m[lower(hits[1])] AS team, coalesce(nullif(country, ''), '--') AS country,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(make_timestamp(epoch_us(try_strptime(replace(regexp_replace(timestamp, '\.\d+', ''), 'Z', '+00:00'),
                                                               '%Y-%m-%dT%H:%M:%S%z'))) AS DATE) END AS day
    FROM tagged WHERE len(hits) > 0
)
SELECT team, country, day, grouping(team) = 1 AS all_teams, grouping(country) = 1 AS all_countries,
       grouping(day) = 1 AS all_days, count(*) AS mentions
FROM mentions GROUP BY CUBE (team, country, day) HAVING count(*) > 0
