SELECT file_name, id, timestamp, "user", text, country, count(*) AS copies
FROM tweets GROUP BY ALL HAVING count(*) > 1
