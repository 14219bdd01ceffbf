SELECT CAST(row_number() OVER (ORDER BY mentions DESC, team_key, country_key) AS BIGINT) AS rank,
       team_key AS team, country_key AS country, mentions
FROM (
    SELECT coalesce(nullif(team, ''), '--') AS team_key, coalesce(nullif(country, ''), '--') AS country_key, mentions
    FROM standings_snapshot
)
