WITH vocab AS (SELECT list('#' || lower(tag)) AS tags FROM teams),
listed AS (
    SELECT row_number() OVER () AS post,
           list_transform(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])(#[A-Za-z0-9_]+)', 1), lambda x: lower(x)) AS held
    FROM tweets
),
dropped AS (
    SELECT post, unnest(held) AS hashtag, generate_subscripts(held, 1) AS place
    FROM listed, vocab WHERE NOT list_has_any(held, vocab.tags)
),
near AS (
    SELECT hashtag, team, levenshtein(hashtag, '#' || lower(tag)) AS edits
    FROM (SELECT DISTINCT hashtag FROM dropped), teams
),
meant AS (
    SELECT hashtag, min(edits) AS edits, arg_min(team, edits) AS team FROM near n
    WHERE edits <= 2 AND edits = (SELECT min(edits) FROM near m WHERE m.hashtag = n.hashtag)
    GROUP BY hashtag HAVING count(*) = 1
)
SELECT hashtag, team, edits, count(*) AS posts
FROM (SELECT post, hashtag, team, edits FROM dropped JOIN meant USING (hashtag)
      QUALIFY row_number() OVER (PARTITION BY post ORDER BY place) = 1)
GROUP BY ALL
