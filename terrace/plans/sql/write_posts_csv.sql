SELECT id, nullif(timestamp, '') AS timestamp, nullif("user", '') AS "user", nullif(text, '') AS text,
       nullif(country, '') AS country
FROM tweets
