WITH per_post AS (
    SELECT row_number() OVER () AS rid,
           list_transform(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 1), lambda x: lower(x)) AS tags
    FROM tweets
),
occ AS (SELECT rid, unnest(tags) AS hashtag FROM per_post)
SELECT hashtag, count(*) AS count, count(DISTINCT rid) AS posts,
       hashtag IN (SELECT '#' || lower(tag) FROM teams) AS in_vocabulary
FROM occ GROUP BY hashtag
