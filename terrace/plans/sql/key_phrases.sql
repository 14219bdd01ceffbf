WITH pairs AS (
    SELECT t[i] AS first, t[i + 1] AS second, count(*) AS o
    FROM (SELECT t, unnest(range(1, len(t))) AS i FROM (SELECT file_name, line_no, list_transform(regexp_extract_all(value, '[A-Za-z0-9''\x{4e00}-\x{9fff}]+', 0), lambda x: lower(x)) AS t FROM text_lines)) GROUP BY 1, 2
),
totals AS (
    SELECT first, second, o,
           CAST(sum(o) OVER (PARTITION BY first) AS DOUBLE) AS r, CAST(sum(o) OVER (PARTITION BY second) AS DOUBLE) AS c,
           CAST(sum(o) OVER () AS DOUBLE) AS n
    FROM pairs
),
cells AS (
    SELECT *, [[o, r * c / n], [r - o, r * (n - c) / n], [c - o, (n - r) * c / n], [n - r - c + o, (n - r) * (n - c) / n]] AS cell
    FROM totals WHERE o > r * c / n
),
scored AS (
    SELECT first, second, o AS count,
           round(2 * list_sum(list_transform(cell, lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)), 3) AS score
    FROM cells
)
SELECT row_number() OVER (ORDER BY score DESC, first, second) AS rank, first, second, count, score
FROM scored QUALIFY rank <= 50
