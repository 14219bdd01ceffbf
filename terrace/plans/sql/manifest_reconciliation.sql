WITH per_file AS (SELECT file_name, count(*) AS n FROM tweets GROUP BY 1)
SELECT coalesce(d.file_name, p.file_name) AS file_name, d.file_name IS NOT NULL AS listed, d.modified_at,
       coalesce(p.n, 0) AS rows,
       CASE WHEN d.file_name IS NULL THEN 'unlisted' WHEN p.n IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM drop_files d FULL OUTER JOIN per_file p ON d.file_name = p.file_name
