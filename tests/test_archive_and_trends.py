"""The post archive, daily standings and trend jobs, on small made-up tables and by brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime

import duckdb

from frames import data_dir
from terrace.operators.inbox import join_lines, split_records
from terrace.operators.running import running_sum
from terrace.plans import archive, keywords, quality, standings, trends

HEADER = "id,timestamp,user,text,country"
NOON = "2026-06-01T12:00:00Z"


def _inbox(spark, **files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_running_sums_cross_blocks(spark):
    rows = [(g, i, i % 3) for g in "ab" for i in range(1, 40)]
    got = running_sum(spark.createDataFrame(rows, "g string, i int, v int"), ["g"], "i", "v", "s", block=7).collect()
    assert len(got) == len(rows)
    assert all(r.s == sum(i % 3 for i in range(1, r.i + 1)) for r in got)


def test_records_may_span_lines(spark):
    lines = _inbox(
        spark,
        a=["﻿" + HEADER + "\r", f'1,{NOON},u,"two\r', "", 'lines, ""quoted""",XX\r', "", f"2,{NOON},u,t,XX", HEADER],
        b=["x,y", '3,"never closed', "more", "and more"],
    )
    got = {(r.file_name, r.line_no): r.fields for r in split_records(join_lines(lines)).collect()}
    assert got == {
        ("a", 2): ["1", NOON, "u", 'two\n\nlines, "quoted"', "XX"],
        ("a", 6): ["2", NOON, "u", "t", "XX"],
        ("b", 1): ["x", "y"],
        ("b", 2): None,
    }


def test_inbox_records_match_a_line_by_line_reader(spark):
    path = f"{data_dir('sf0.01')}/inbox_lines.parquet"
    want, held = Counter(), defaultdict(str)
    for name, number, line in duckdb.sql(f"SELECT file_name, line_no, line FROM '{path}' ORDER BY 1, 2").fetchall():
        line = line.removesuffix("\r")
        held[name] += line.removeprefix("﻿") if number == 1 else line
        if held[name].count('"') % 2:
            held[name] += "\n"
        else:
            want[name, held.pop(name)] += 1
    want += Counter((name, None) for name in held)
    got = Counter((r.file_name, r.record) for r in join_lines(spark.read.parquet(path)).collect())
    assert got == want


def test_rising_teams_are_measured_against_their_last_day(spark):
    hour = lambda d, h: datetime(2026, 6, d, h)
    rows = [(hour(1, 0), "A", 24), (hour(2, 0), "A", 2), (hour(2, 0), "B", 1), (hour(2, 1), "A", 1), (hour(1, 12), "C", 48), (hour(2, 0), "C", 2)]
    got = trends.rising_teams(spark.createDataFrame(rows, "hour timestamp, team string, mentions long"))
    assert sorted(map(tuple, got.where("hour >= '2026-06-02'").collect())) == [
        (hour(2, 0), 1, "A", 2, 1.0), (hour(2, 0), 2, "B", 1, 0.0), (hour(2, 1), 1, "A", 1, 2 / 24),
    ]


def _names_in(text: str, teams: list[str]) -> set[str]:
    """Teams that a text names, from all places where a name stands."""
    word, places = re.compile("[A-Za-z0-9_]"), []
    for team in teams:
        at = text.find(team)
        while at >= 0:
            end = at + len(team)
            if not (at and (word.match(text[at - 1]) or text[at - 1] == "#")) and not word.match(text[end : end + 1]):
                places.append((at, end, team))
            at = text.find(team, at + 1)
    return {t for a, b, t in places if not any(x <= a and b <= y and y - x > b - a for x, y, _ in places)}


def test_missed_mentions_match_brute_force(spark, tmp_path):
    teams = ["Harland", "Harland North", "North", "North Bay", "Côte"]
    texts = [
        "Harland North wins", "Harland Northern", "Harland North Bay #har", "#Harland xNorth", "Côte, North", "Harland", "", None,
        "New Harland and Harland North #HAR!", "North North Bay_", "Harland #harx",
    ]
    spark.createDataFrame([(t, f"har{'x' * i * 2}", "XX") for i, t in enumerate(teams)], "team string, tag string, country string").write.parquet(
        f"{tmp_path}/teams.parquet"
    )
    spark.createDataFrame([(t,) for t in texts], "text string").write.parquet(f"{tmp_path}/tweets.parquet")
    named, missed = Counter(), Counter()
    for text in filter(None, texts):
        for team in _names_in(text, teams):
            named[team] += 1
            missed[team] += not re.search(r"(?i)(?<!\w)#har(xx)*(?!\w)", text)
    got = {r.team: (r.named, r.missed) for r in trends.missed_mentions(spark, str(tmp_path)).collect()}
    assert got == {t: (named[t], missed[t]) for t in teams}


def test_contents_tell_null_from_empty_and_count_repeats(spark):
    rows = [("a", "x", None), ("a", "y", ""), ("b", "y", ""), ("b", "x", None), ("c", "x", ""), ("c", "y", None), ("d", "x", None), ("d", "y", ""), ("d", "y", "")]
    posts = spark.createDataFrame([(f, "t", "u", t, c) for f, t, c in rows], "file_name string, timestamp string, user string, text string, country string")
    content = {r.file_name: r.content for r in quality.file_contents(posts).collect()}
    assert content["a"] == content["b"] and len(set(content.values())) == 3


def test_a_term_is_found_in_the_index(spark, scratch):
    index = keywords.search_index(spark, data_dir("sf0.001"), scratch)
    found = keywords.find_term(index, "The")
    assert found.count() > 0 and {r.token for r in found.collect()} == {"the"}
