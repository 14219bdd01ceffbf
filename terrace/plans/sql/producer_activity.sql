WITH per_file AS (SELECT file_name, count(*) AS n FROM tweets GROUP BY 1)
SELECT d.producer, count(*) AS files, count(*) FILTER (WHERE p.n IS NULL) AS empty_files,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS posts, min(d.modified_at) AS first_drop, max(d.modified_at) AS last_drop
FROM drop_files d LEFT JOIN per_file p USING (file_name) GROUP BY d.producer
