"""Synthetic posts: exact rules, distribution, and independence from partitioning."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from frames import data_dir
from terrace.operators.synth import synthesize_posts
from terrace.plans.generate import materials

BASE = datetime(2026, 6, 20, 18, 30, 0, tzinfo=timezone.utc)
TS = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}\+00:00$")


def test_rules_hold_for_every_row(spark):
    mats = materials(spark, data_dir("sf0.001"))
    rows = synthesize_posts(spark, 3000, mats, seed=5, base=BASE, with_labels=True).collect()
    assert [r.id for r in rows] == list(range(1, 3001))
    team_of_tag = dict(zip(mats.tags, mats.teams))
    country_of_tag = dict(zip(mats.tags, mats.countries))
    bodies = {tone: {b for _, b in opts} for tone, opts in mats.templates.items()}
    for r in rows:
        assert TS.match(r.timestamp), r.timestamp
        t = datetime.fromisoformat(r.timestamp)
        assert BASE - timedelta(hours=1) <= t <= BASE
        assert (t.microsecond % 1000) == 0
        assert team_of_tag[r.tag] == r.team and country_of_tag[r.tag] == r.country
        filled = {b.replace("{team}", r.team).replace("{tag}", r.tag) for b in bodies[r.tone]}
        assert r.text in filled
        stem = next(s for s in sorted(mats.stems, key=len, reverse=True) if r.user.startswith(s))
        assert 10 <= int(r.user[len(stem):]) <= 9999


def test_same_rows_for_any_partitioning(spark):
    mats = materials(spark, data_dir("sf0.001"))
    a = synthesize_posts(spark, 5000, mats, seed=11, base=BASE, partitions=1)
    b = synthesize_posts(spark, 5000, mats, seed=11, base=BASE, partitions=37)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthesize_posts(spark, 5000, mats, seed=12, base=BASE, partitions=3)
    assert a.exceptAll(c).count() > 4000


def test_shares_within_one_point(spark):
    mats = materials(spark, data_dir("sf0.001"))
    n = 100_000
    df = synthesize_posts(spark, n, mats, seed=3, base=BASE, with_labels=True).cache()
    tones = {r.tone: r["count"] / n for r in df.groupBy("tone").count().collect()}
    for tone, w in (("praise", 0.55), ("criticism", 0.15), ("neutral", 0.30)):
        assert abs(tones[tone] - w) < 0.01
    teams = [r["count"] / n for r in df.groupBy("team").count().collect()]
    assert len(teams) == len(mats.teams)
    assert all(abs(s - 1 / len(mats.teams)) < 0.01 for s in teams)
    offs = df.select(((F.lit(int(BASE.timestamp() * 1000)) - F.unix_millis(F.to_timestamp("timestamp"))) / 3_600_000).alias("o"))
    deciles = [r.c for r in offs.groupBy(F.floor(F.col("o") * 10).alias("d")).agg(F.count("*").alias("c")).collect()]
    assert all(abs(c / n - 0.1) < 0.01 for c in deciles if c > 10)
    df.unpersist()
