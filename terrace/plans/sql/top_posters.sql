WITH vocab AS (
    SELECT map_from_entries(list(struct_pack(k := '#' || lower(tag), v := team))) AS m FROM teams
),
flagged AS (
    SELECT t."user",
           coalesce(len(list_filter(regexp_extract_all(t.text, '(?:^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 1),
                                    lambda x: map_contains(vocab.m, lower(x)))) > 0, false) AS tagged
    FROM tweets t, vocab WHERE t."user" IS NOT NULL
),
per_user AS (
    SELECT "user", count(*) AS posts, sum(CAST(tagged AS BIGINT)) AS tagged FROM flagged GROUP BY 1
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY posts DESC, "user") AS BIGINT) AS rank, "user", posts,
           CAST(tagged AS BIGINT) AS tagged
    FROM per_user
) WHERE rank <= 20
