SELECT file_name, id, country, coalesce(nullif(country, ''), '--') AS country_key FROM tweets
