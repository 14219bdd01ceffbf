"""Corrected tags, as-of joins, sessions, bursts and delay summaries against plain versions on made-up rows."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from frames import data_dir, same_multiset, spark_rows
from terrace.functions.posts import post_time_micros, utc_micros_of_local
from terrace.functions.tags import Vocabulary
from terrace.operators import misspelled, sessions
from terrace.operators.asof import last_before
from terrace.plans import delays, moments

RNG = random.Random(6)


def test_posts_count_for_the_first_hashtag_that_misspells_one_tag(spark):
    teams = spark.createDataFrame([("brenn", "Brenn"), ("brunn", "Brunn"), ("valdoria", "Valdoria"), ("ab", "Ab")], "tag string, team string")
    texts = {
        "#valdorians win": ("#valdorians", "Valdoria", 2), "#VALDORI": ("#valdori", "Valdoria", 1),
        "#cup #valdroia #valdori": ("#valdroia", "Valdoria", 2), "#brann": None,  # as near to one as to the other
        "#brenn": None, "#brenn #valdori": None, "x#valdori": None, "#valdorianas_": None, "#brennn!": ("#brennn", "Brenn", 1),
        "#b": ("#b", "Ab", 1), "#" + "v" * 3000: None, "no tag": None, "": None, None: None, "#abcd_e": None,
    }
    posts = spark.createDataFrame([(t,) for t in texts] * 2, "text string")
    got = misspelled.corrected_tags(posts, Vocabulary.from_table(teams, country_col=None), teams).collect()
    assert sorted(map(tuple, got)) == sorted((*t, 2) for t in texts.values() if t)


def test_near_tags_are_those_within_the_edit_distance(spark):
    words = sorted({"".join(RNG.choice("abc") for _ in range(RNG.randrange(1, 7))) for _ in range(150)})
    tags = spark.createDataFrame([(w, w.upper()) for w in words[::9]], "tag string, team string")
    hashtags = spark.createDataFrame([("#" + w,) for w in words], "hashtag string")
    pairs = hashtags.crossJoin(tags).withColumn("edits", F.levenshtein(F.substring("hashtag", 2, 99), "tag")).collect()
    want = {}
    for word in {p.hashtag for p in pairs}:
        near = min(p.edits for p in pairs if p.hashtag == word)
        meant = [p.team for p in pairs if p.hashtag == word and p.edits == near]
        if near <= 2 and len(meant) == 1:
            want[word] = (meant[0], near)
    assert {r.hashtag: (r.team, r.edits) for r in misspelled.nearest_tags(hashtags, tags).collect()} == want


@pytest.mark.parametrize("block_seconds", [1, 60])
def test_events_get_the_last_state_before_them(spark, block_seconds):
    second = 1_000_000
    states = [(RNG.randrange(300) * second // 2, n) for n in range(40)] + [(-5, 77), (900 * second, 78)]
    events = [(i, RNG.randrange(-10, 1000) * second // 2) for i in range(200)] + [(900, 900 * second), (901, None)]
    got = last_before(spark.createDataFrame(events, "e int, t long"), spark.createDataFrame(states, "t long, s int"), "t", "s", block_seconds)
    want = [(e, t, max((s for s in states if s[0] <= t), default=(0, None))[1]) for e, t in events if t is not None]
    assert got.columns == ["e", "t", "s"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def _at(minutes, micros=0):
    return (datetime(2026, 6, 1) + timedelta(minutes=minutes, microseconds=micros)).isoformat(timespec="microseconds") + "+00:00"


def test_bursts_have_the_greatest_total_strength():
    for _ in range(60):
        n = RNG.randrange(2, 9)
        counts = [RNG.choice([0, 0, 1, 2, 9]) for _ in range(n)]
        usual, cost = sum(counts) / n, math.log(n)
        strength = lambda a, b: math.log(3) * sum(counts[a:b]) - 2 * usual * (b - a) - cost
        runs = [(a, b) for a, b in combinations(range(n + 1), 2) if strength(a, b) > 0]
        best = max(
            (sum(strength(*r) for r in chosen) for k in range(4) for chosen in combinations(runs, k)
             if all(x[1] <= y[0] for x, y in zip(chosen, chosen[1:]))),
        )
        hours = [h for h in range(n) if counts[h]]
        got = moments.bursts([100 + h for h in hours], [counts[h] for h in hours], usual, cost)
        assert math.isclose(sum(b[3] for b in got), best, abs_tol=1e-9)
        for first, last, mentions, value in got:
            assert mentions == sum(counts[first - 100 : last - 99]) and math.isclose(value, strength(first - 100, last - 99))


def test_a_busy_hour_is_a_burst(spark):
    day = datetime(2026, 6, 1)
    hourly = [(day + timedelta(hours=h), "Red", 20 if h in (5, 6) else 1) for h in range(0, 24, 1)] + [(day, "Blue", 1)]
    got = spark_rows(moments.team_bursts(spark.createDataFrame(hourly, "hour timestamp, team string, mentions long")))[1]
    strength = math.log(3) * 40 - 2 * (62 / 24) * 2 - math.log(24)
    assert [r[:4] for r in got] == [("Red", day + timedelta(hours=5), day + timedelta(hours=6), 40)]
    assert math.isclose(got[0][4], strength)


def test_percentiles_of_delays_and_of_merged_days(spark, monkeypatch):
    posts = [("a", _at(m)) for m in range(0, 100)] + [("b", _at(1500 + m)) for m in range(100)] + [("a", "n/a"), ("none", _at(1))]
    listing = [("a", "p", datetime(2026, 6, 1, 2)), ("b", "p", datetime(2026, 6, 2, 2, 40)), ("c", "q", datetime(2026, 6, 2))]
    posts = spark.createDataFrame(posts, "file_name string, timestamp string")
    listing = spark.createDataFrame(listing, "file_name string, producer string, modified_at timestamp_ntz")
    monkeypatch.setattr(delays, "read_table", lambda spark, folder, name: {"tweets": posts, "drop_files": listing}[name])
    got = {r.day and r.day.day: r for r in delays.delay_percentiles(spark, "").collect()}
    assert {d: r.posts for d, r in got.items()} == {1: 100, 2: 100, None: 200}
    assert (got[1].p50, got[1].p95, got[1].p99) == (70 * 60, 115 * 60, 119 * 60)
    assert got[2].p50 == 50 * 60 and 60 * 60 <= got[None].p50 <= 61 * 60


def test_percentiles_stay_within_the_rank_error(spark):
    folder = data_dir("sf0.01")
    rows = delays.delay_percentiles(spark, folder).where("day IS NULL").collect()
    exact = spark.read.parquet(f"{folder}/tweets.parquet").join(spark.read.parquet(f"{folder}/drop_files.parquet"), "file_name")
    delay = (utc_micros_of_local("modified_at") - post_time_micros("timestamp")) / 1e6
    exact = exact.select("producer", delay.alias("delay")).where("delay IS NOT NULL").toPandas()
    assert len(rows) == exact["producer"].nunique()
    for row in rows:
        values = exact.loc[exact["producer"] == row.producer, "delay"]
        assert row.posts == len(values)
        for name, q in delays.QUANTILES.items():
            assert (values <= row[name]).mean() >= q - 0.002 and (values >= row[name]).mean() >= 1 - q - 0.002
