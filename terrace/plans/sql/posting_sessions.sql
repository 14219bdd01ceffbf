WITH timed AS (
    SELECT "user", CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
          THEN epoch_us(try_strptime(replace(regexp_replace(timestamp, '\.\d+', ''), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
               + CAST(rpad(coalesce(regexp_extract(timestamp, '\.(\d+)', 1), ''), 6, '0') AS BIGINT)
     END AS t FROM tweets WHERE "user" <> ''
),
marked AS (
    SELECT "user", t, coalesce(t - lag(t) OVER (PARTITION BY "user" ORDER BY t) >= 1800000000, true) AS starts
    FROM timed WHERE t IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY "user" ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT "user", make_timestamp(min(t)) AS started_at, make_timestamp(max(t)) AS ended_at, count(*) AS posts
FROM numbered GROUP BY "user", session
