"""Merging and ranking totals: null-safe keys, associativity, fixed tie-breaks."""

from __future__ import annotations

from terrace.operators import mentions as M

SCHEMA = "team string, country string, mentions long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_cases(spark):
    prior = spark.createDataFrame([("A", "X", 3), ("B", "Y", 1), (None, "--", 2), (None, "--", 1)], SCHEMA)
    delta = spark.createDataFrame([("A", "X", 2), ("C", "Z", 5), (None, "--", 4)], SCHEMA)
    got = _rows(M.merge_counts(prior, delta))
    assert got == sorted([("A", "X", 5), ("B", "Y", 1), ("C", "Z", 5), (None, "--", 7)], key=str)


def test_merge_is_associative_and_commutative(spark):
    a = spark.createDataFrame([("A", "X", 1), (None, None, 2)], SCHEMA)
    b = spark.createDataFrame([("A", "X", 3), ("B", "", 1)], SCHEMA)
    c = spark.createDataFrame([(None, None, 5), ("B", "", 2)], SCHEMA)
    left = _rows(M.merge_counts(M.merge_counts(a, b), c))
    right = _rows(M.merge_counts(a, M.merge_counts(c, b)))
    assert left == right


def test_rank_mentions_labels_and_ties(spark):
    totals = spark.createDataFrame(
        [("A", "Y", 2), ("A", "X", 2), (None, None, 9), ("B", "", 2), ("C", " ", 1)], SCHEMA
    )
    got = [tuple(r) for r in M.rank_mentions(totals).orderBy("rank").collect()]
    assert got == [(1, "--", "--", 9), (2, "A", "X", 2), (3, "A", "Y", 2), (4, "B", "--", 2), (5, "C", " ", 1)]


def test_mention_counts_sum_to_tagged_rows(spark):
    from frames import data_dir
    from terrace.sources.tables import read_table, read_vocabulary

    folder = data_dir("odd")
    vocab = read_vocabulary(spark, folder)
    posts = read_table(spark, folder, "tweets")
    total = M.mention_counts(M.enrich_posts(posts, vocab)).agg({"mentions": "sum"}).first()[0]
    assert total == M.tagged_posts(posts, vocab).count()
    assert total + M.untagged_posts(posts, vocab).count() == posts.count()


def test_number_rows_across_partitions(spark):
    from pyspark.sql import functions as F

    from terrace.operators.ranking import number_rows, rank_all

    df = spark.range(20000).select(
        (F.xxhash64("id") % 500).alias("score"), F.col("id").cast("string").alias("name")
    ).repartition(13)
    order = [F.col("score").desc(), F.col("name").asc()]
    got = number_rows(df, order).select("rank", "score", "name").collect()
    want = rank_all(df, order).select("rank", "score", "name").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert sorted(r["rank"] for r in got) == list(range(1, 20001))
