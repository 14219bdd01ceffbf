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
batches AS (
    SELECT file_name, CAST(row_number() OVER (ORDER BY modified_at, file_name) - 1 AS BIGINT) AS batch_id FROM drop_files
),
deltas AS (
    SELECT b.batch_id, e.team, e.country_key AS country, count(*) AS n
    FROM enriched e JOIN batches b USING (file_name) GROUP BY 1, 2, 3
),
totals AS (
    SELECT b.batch_id, d.team, d.country, CAST(sum(d.n) AS BIGINT) AS mentions
    FROM batches b JOIN deltas d ON d.batch_id <= b.batch_id GROUP BY 1, 2, 3
),
ranked AS (
    SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY mentions DESC, team, country) AS BIGINT) AS rank,
           team, country, mentions
    FROM totals
)
SELECT batch_id, rank, team, country, mentions FROM ranked
