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
),
timed AS (SELECT team, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
          THEN epoch_us(try_strptime(replace(regexp_replace(timestamp, '\.\d+', ''), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
               + CAST(rpad(coalesce(regexp_extract(timestamp, '\.(\d+)', 1), ''), 6, '0') AS BIGINT)
     END AS t FROM enriched)
SELECT make_timestamp(CAST(floor(t / 3600000000) * 3600000000 AS BIGINT)) AS hour, team, count(*) AS mentions
FROM timed WHERE t IS NOT NULL GROUP BY 1, 2
