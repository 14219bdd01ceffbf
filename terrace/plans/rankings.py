"""Published leaderboard rankings, one per dropped file, replayed as a batch job.

Batches are the listed files in landing order (``modified_at``, then
``file_name``); batch ``n`` adds the posts of the n-th file. The ranking after
batch ``n`` holds every (team, country) key mentioned in batches ``0..n``.

Instead of re-aggregating all earlier posts for every batch, the job counts
each batch's delta once, turns deltas into running totals per key, and spreads
each running total over the batches until the key changes again. This is done
in blocks of batches: only the deltas and each block's starting totals are
shuffled, and the task that has a block ranks all of its batches. The rankings
themselves, by far the largest table, never move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.operators import mentions as M
from terrace.operators.ranking import attach_row, number_rows
from terrace.plans.workspace import run_folder
from terrace.sources.tables import read_table, read_text_table, read_vocabulary

KEYS = ["team", "country"]
BLOCK_BATCHES = 100
RANKING_TYPES = {
    "batch_id": pa.int64(),
    "rank": pa.int64(),
    "team": pa.string(),
    "country": pa.string(),
    "mentions": pa.int64(),
    "previous_rank": pa.int64(),
}
RANKINGS = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in RANKING_TYPES.items())


def file_batches(listing: DataFrame) -> DataFrame:
    """Number listed files from 0 by landing time: ``file_name, batch_id``.

    The listing grows with the data, so it is numbered by a global sort plus
    per-partition offsets (:func:`number_rows`), never in one task.
    """
    files = listing.select("file_name", "modified_at")
    numbered = number_rows(files, [F.col("modified_at").asc(), F.col("file_name").asc()], "batch_id", start=0)
    return numbered.select("file_name", "batch_id")


def _running_totals(changes: DataFrame, keys: list[str], until: Column) -> DataFrame:
    """Totals of ``keys`` at every ``step`` from their first change to ``until``: ``keys..., step, mentions``."""
    by_key = Window.partitionBy(*keys).orderBy("step")
    running = changes.select(
        *keys,
        "step",
        F.sum("mentions").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("mentions"),
        F.coalesce(F.lead("step").over(by_key) - 1, until).alias("_to"),
    )
    return running.select(*keys, F.explode(F.sequence("step", "_to")).alias("step"), "mentions")


def _rank_block(changes: pa.Table, block: int) -> pa.Table:
    """Every ranking of one block of batches from its ``changes``.

    A change without a ``step`` is a total from before the block.
    """
    cells = changes.to_pydict()
    first, last = cells["_block"][0] * block, cells["_last"][0]
    named = list(zip(*(cells[k] for k in KEYS)))
    # Spark's ascending order: nulls first, then by code point.
    keys = sorted(set(named), key=lambda key: [(part is not None, part or "") for part in key])
    place = {key: i for i, key in enumerate(keys)}
    # Row 0 holds the totals before the block, row n those after its n-th batch.
    totals = np.zeros((min(last - first + 1, block) + 1, len(keys)), dtype=np.int64)
    rows = [0 if step is None else step - first + 1 for step in cells["step"]]
    np.add.at(totals, (rows, [place[key] for key in named]), cells["mentions"])
    totals = totals.cumsum(axis=0)
    ranks = np.empty_like(totals)
    np.put_along_axis(ranks, np.argsort(-totals, axis=1, kind="stable"), np.arange(1, len(keys) + 1)[None, :], axis=1)
    batch, key = np.nonzero(totals[1:])
    columns = {
        "batch_id": pa.array(first + batch),
        "rank": pa.array(ranks[batch + 1, key]),
        **{name: pa.array([k[i] for k in keys], pa.string()).take(pa.array(key)) for i, name in enumerate(KEYS)},
        "mentions": pa.array(totals[batch + 1, key]),
        "previous_rank": pa.array(ranks[batch, key], mask=totals[batch, key] == 0),
    }
    return pa.table(columns)


def _wanted_ranks(changes: pa.Table, wanted: pa.Table, block: int) -> pa.Table:
    """The rows of one block's rankings that ``wanted`` names."""
    if not changes.num_rows or not wanted.num_rows:
        return pa.table({name: pa.array([], kind) for name, kind in RANKING_TYPES.items()})
    ranked = _rank_block(changes, block)
    found = ranked.join(wanted.select(["batch_id", *KEYS]), ["batch_id", *KEYS], join_type="left semi")
    return found.select(ranked.column_names)


def cumulative_rankings(
    deltas: DataFrame, last_batch: DataFrame, block: int = BLOCK_BATCHES, wanted: DataFrame | None = None
) -> DataFrame:
    """Rankings after every batch from per-batch deltas ``batch_id, team, country, mentions``.

    Adds each key's ``previous_rank``, null if it was not in the ranking before.
    ``last_batch`` is a one-row table holding the highest ``batch_id``. Each
    block of ``block`` batches starts from the totals of the blocks before it.
    With ``wanted``, distinct ``batch_id, team, country``, only those rows of the
    rankings leave their task.
    """
    keys = [*KEYS, "_last"]
    changes = attach_row(deltas, last_batch).select(*keys, F.col("batch_id").alias("step"), "mentions")
    block_of = lambda step: F.floor(F.col(step) / block)
    per_block = changes.groupBy(*keys, block_of("step").alias("step")).agg(F.sum("mentions").alias("mentions"))
    totals = _running_totals(per_block, keys, block_of("_last"))
    carried = totals.select(*keys, F.lit(None).cast("long").alias("step"), "mentions", (F.col("step") + 1).alias("_block"))
    in_blocks = changes.withColumn("_block", block_of("step")).unionByName(carried.where(F.col("_block") <= block_of("_last")))
    # A stated number of tasks, as adaptive execution would go by the few bytes read, not the many written.
    spark = deltas.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = in_blocks.repartition(tasks, "_block").groupBy("_block")
    if wanted is None:
        return blocks.applyInArrow(lambda rows: _rank_block(rows, block), RANKINGS)
    asked = wanted.select("batch_id", *KEYS, block_of("batch_id").alias("_block")).repartition(tasks, "_block")
    return blocks.cogroup(asked.groupBy("_block")).applyInArrow(lambda rows, named: _wanted_ranks(rows, named, block), RANKINGS)


def rankings_per_batch(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Rankings after each listed file: ``batch_id, rank, team, country, mentions, previous_rank``.

    With ``wanted``, distinct ``batch_id, team, country``, only the rows it names.
    """
    vocab = read_vocabulary(spark, folder)
    listing = read_table(spark, folder, "drop_files")
    batches = file_batches(listing)
    posts = read_text_table(spark, folder, "tweets").select("file_name", "text", "country")
    counts = M.mention_counts(M.enrich_posts(posts, vocab), ["file_name", *KEYS])
    deltas = counts.join(batches, "file_name").select("batch_id", *KEYS, "mentions")
    last = batches.agg(F.max("batch_id").alias("_last"))
    return cumulative_rankings(deltas, last, wanted=wanted)


def publish_rankings(rankings: DataFrame, out: str) -> None:
    """Write rankings partitioned by ``batch_id``; rewriting a batch replaces its partition.

    Replacing partitions moves them one by one on the driver. A new table has
    none to replace, so there each task puts its own partitions in place.
    """
    spark = rankings.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out)
    writer = rankings.write.partitionBy("batch_id")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out)
    else:
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(out)


def batch_rankings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every batch's ranking to ``out`` and return the published table."""
    target = out or run_folder(spark, "rankings")
    publish_rankings(rankings_per_batch(spark, folder).drop("previous_rank"), target)
    published = spark.read.parquet(target)
    return published.select(F.col("batch_id").cast("long").alias("batch_id"), "rank", *KEYS, "mentions")


def rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """How each key moved between consecutive rankings: ``batch_id, team, country, rank, previous_rank, movement``.

    A key, once mentioned, is in every later ranking, so its previous row is
    that of batch ``n-1``.
    """
    ranked = rankings_per_batch(spark, folder).select("batch_id", *KEYS, "rank", "previous_rank")
    return ranked.withColumn("movement", F.col("previous_rank") - F.col("rank"))
