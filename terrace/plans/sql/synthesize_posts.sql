WITH sizes AS (SELECT count(*) AS n FROM tweets),
team_lists AS (
    SELECT list(team ORDER BY tag) AS teams, list(tag ORDER BY tag) AS tags, list(country ORDER BY tag) AS countries
    FROM teams
),
template_lists AS (
    SELECT list(body ORDER BY template_id) FILTER (WHERE tone = 'praise') AS praise,
           list(body ORDER BY template_id) FILTER (WHERE tone = 'criticism') AS criticism,
           list(body ORDER BY template_id) FILTER (WHERE tone = 'neutral') AS neutral
    FROM post_templates
),
stem_list AS (SELECT list(stem ORDER BY stem) AS stems FROM handle_stems),
draws AS (
    SELECT id,
           CAST(('0x' || substr(md5('20260611:team:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_team,
           CAST(('0x' || substr(md5('20260611:tone:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_tone,
           CAST(('0x' || substr(md5('20260611:template:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_tpl,
           CAST(('0x' || substr(md5('20260611:stem:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_stem,
           CAST(('0x' || substr(md5('20260611:number:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_num,
           CAST(('0x' || substr(md5('20260611:offset:' || id), 1, 8)) AS UBIGINT) / 4294967296.0 AS u_off
    FROM (SELECT range + 1 AS id FROM range((SELECT n FROM sizes)))
),
picked AS (
    SELECT d.id,
           CAST(floor(d.u_team * len(tl.teams)) + 1 AS INTEGER) AS ti,
           CASE WHEN d.u_tone < 0.55 THEN tp.praise WHEN d.u_tone < 0.55 + 0.15 THEN tp.criticism ELSE tp.neutral END AS bodies,
           d.u_tpl, d.u_stem, d.u_num, d.u_off, tl.teams, tl.tags, tl.countries, sl.stems
    FROM draws d, team_lists tl, template_lists tp, stem_list sl
)
SELECT CAST(id AS INTEGER) AS id,
       strftime(make_timestamp((1782907200000 - CAST(floor(u_off * 3600001) AS BIGINT)) * 1000), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS timestamp,
       stems[CAST(floor(u_stem * len(stems)) + 1 AS INTEGER)] || CAST(CAST(floor(u_num * 9990) + 10 AS BIGINT) AS VARCHAR) AS "user",
       replace(replace(bodies[CAST(floor(u_tpl * len(bodies)) + 1 AS INTEGER)], '{team}', teams[ti]), '{tag}', tags[ti]) AS text,
       countries[ti] AS country
FROM picked
