SELECT s.team, s.country, CAST(sum(s.mentions) AS BIGINT) AS mentions, count(*) AS saved_rows,
       coalesce(bool_or(s.team IN (SELECT team FROM teams)), false) AS known
FROM standings_snapshot s GROUP BY s.team, s.country
