"""Streams and saved totals with rows worked out by hand."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from terrace.functions.csvline import strip_line
from terrace.functions.tags import Vocabulary
from terrace.operators import mentions as M
from terrace.plans import generate, mentions
from terrace.streaming.ingest import decoded_path
from terrace.streaming.leaderboard import drain_leaderboard

VOCAB = Vocabulary(tags=("red", "blue"), teams=("Red", "Blue"))


def _drop(folder, name, texts, age_days=0):
    """A made-up post file that landed ``age_days`` ago."""
    path = folder / name
    rows = [f"{i},2026-06-01T00:00:00+00:00,u,{t},XX" for i, t in enumerate(texts)]
    path.write_text("\n".join(["id,timestamp,user,text,country", *rows]) + "\n")
    landed = time.time() - 86_400 * age_days
    os.utime(path, (landed, landed))


def test_files_that_land_with_an_old_time_are_counted(spark, tmp_path):
    (src := tmp_path / "in").mkdir()
    drain = lambda: drain_leaderboard(spark, str(src), str(tmp_path / "out"), VOCAB, str(tmp_path / "ckpt"), 120, max_files=5)
    assert drain().collect() == []
    _drop(src, "new.csv", ["go #red", "go #red", "#blue"])
    assert [tuple(r) for r in drain().collect()] == [(1, "Red", "XX", 2), (2, "Blue", "XX", 1)]
    _drop(src, "old.csv", ["#blue", "#blue", "nothing"], age_days=30)
    assert [tuple(r) for r in drain().collect()] == [(1, "Blue", "XX", 3), (2, "Red", "XX", 2)]


def test_only_a_null_team_is_shown_as_missing(spark):
    totals = spark.createDataFrame([("", "", 3), (None, None, 2)], "team string, country string, mentions long")
    assert [tuple(r) for r in M.rank_mentions(totals).collect()] == [(1, "", "--", 3), (2, "--", "--", 2)]


def test_only_the_last_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string")
    assert [r[0] for r in lines.select(strip_line("line", F.lit(2))).collect()] == ["a\r", "b", "c"]


def test_paths_are_decoded(spark):
    paths = spark.createDataFrame([("file:/in/my%20file+1.csv",)], "p string")
    assert paths.select(decoded_path("p")).first()[0] == "file:/in/my file+1.csv"


def test_saved_totals_add_up_from_run_to_run(spark, scratch):
    folder = data_dir("sf0.001")
    total = lambda df: df.agg(F.sum("mentions")).first()[0]
    first = total(mentions.merge_standings(spark, folder, scratch))
    posts = total(mentions.mention_counts(spark, folder))
    assert total(mentions.merge_standings(spark, folder, scratch)) == first + posts


def test_producer_writes_300_posts_by_default(spark):
    assert generate.generate_posts(spark, data_dir("sf0.001")).count() == 300
