"""Published per-batch rankings: one copy per batch, and the last equals the batch leaderboard."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import data_dir
from terrace.operators import mentions as M
from terrace.plans import rankings
from terrace.sources.tables import read_table, read_vocabulary


def test_republishing_replaces_partitions(spark, scratch):
    folder = data_dir("sf0.01")
    ranked = rankings.rankings_per_batch(spark, folder).cache()
    rankings.publish_rankings(ranked, scratch)
    rankings.publish_rankings(ranked.where(F.col("batch_id") >= 10), scratch)
    back = spark.read.parquet(scratch)
    assert back.count() == ranked.count()
    ranked.unpersist()


def test_last_ranking_equals_leaderboard_of_listed_files(spark):
    folder = data_dir("odd")
    vocab = read_vocabulary(spark, folder)
    ranked = rankings.rankings_per_batch(spark, folder)
    last_id = ranked.agg(F.max("batch_id")).first()[0]
    assert last_id == read_table(spark, folder, "drop_files").count() - 1
    last = ranked.where(F.col("batch_id") == last_id).select("rank", "team", "country", "mentions")
    listed = read_table(spark, folder, "drop_files").select("file_name")
    posts = read_table(spark, folder, "tweets").join(listed, "file_name", "left_semi")
    want = M.leaderboard(posts, vocab)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, want.collect()))


def test_batch_ids_follow_landing_order(spark):
    listing = spark.createDataFrame(
        [("c", "2026-06-03 00:00:00"), ("a", "2026-06-01 00:00:00"), ("b", "2026-06-01 00:00:00")],
        "file_name string, modified_at string",
    ).withColumn("modified_at", F.to_timestamp_ntz("modified_at")).repartition(3)
    got = {r.file_name: r.batch_id for r in rankings.file_batches(listing).collect()}
    assert got == {"a": 0, "b": 1, "c": 2}



def test_totals_carry_over_blocks_of_batches(spark):
    changes = [(0, "A", 1), (2, "A", 2), (3, "B", 9), (9, "A", 5)]
    deltas = spark.createDataFrame([(b, t, "XX", n) for b, t, n in changes], "batch_id long, team string, country string, mentions long")
    last = spark.createDataFrame([(10,)], "_last long")
    got = {(r.batch_id, r.team): r.mentions for r in rankings.cumulative_rankings(deltas, last, block=3).collect()}
    totals = {(b, t): sum(n for at, team, n in changes if team == t and at <= b) for b in range(11) for t in "AB"}
    assert got == {k: n for k, n in totals.items() if n}


def test_previous_rank_carries_over_blocks_without_moving_rankings(spark):
    changes = [(0, "A", 1), (2, "A", 2), (3, "B", 9), (4, None, 3), (9, "A", 50)]
    deltas = spark.createDataFrame([(b, t, "XX", n) for b, t, n in changes], "batch_id long, team string, country string, mentions long")
    ranked = rankings.cumulative_rankings(deltas, spark.createDataFrame([(10,)], "_last long"), block=3)
    got = {(r.batch_id, r.team): (r["rank"], r.previous_rank) for r in ranked.collect()}
    assert [got[b, "A"] for b in (0, 1, 2, 3, 4, 9, 10)] == [(1, None), (1, 1), (1, 1), (2, 1), (3, 2), (1, 3), (1, 1)]
    assert [got[b, "B"] for b in (3, 4, 9, 10)] == [(1, None), (1, 1), (2, 1), (2, 2)]
    assert [got[b, None] for b in (4, 9)] == [(2, None), (3, 2)]
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.index("FlatMapGroupsInArrow") < plan.index("Exchange")


def test_only_the_wanted_ranks_are_returned(spark):
    changes = [(0, "A", 1), (2, "A", 2), (3, "B", 9), (9, "A", 50)]
    deltas = spark.createDataFrame([(b, t, "XX", n) for b, t, n in changes], "batch_id long, team string, country string, mentions long")
    # B isn't in the ranking yet after batch 1, and C never is.
    wanted = [(1, "A", "XX"), (1, "B", "XX"), (4, "A", "XX"), (10, "B", "XX"), (10, "C", "XX")]
    wanted = spark.createDataFrame(wanted, "batch_id long, team string, country string")
    ranked = rankings.cumulative_rankings(deltas, spark.createDataFrame([(10,)], "_last long"), block=3, wanted=wanted)
    assert {(r.batch_id, r.team, r["rank"]) for r in ranked.collect()} == {(1, "A", 1), (4, "A", 2), (10, "B", 2)}
