WITH contents AS (
    SELECT file_name, modified_at, count(*) AS posts,
           list_sort(list(to_json([timestamp, "user", text, country]))) AS content
    FROM tweets JOIN drop_files USING (file_name) GROUP BY 1, 2
)
SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY modified_at, file_name) AS original, posts
FROM contents QUALIFY file_name <> original
