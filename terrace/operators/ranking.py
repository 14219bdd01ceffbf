"""Ranks, top-k and per-group top-k.

* :func:`top_k` sorts and limits first (Spark plans ``TakeOrderedAndProject``,
  a bounded heap per partition), so only ``k`` rows ever meet in one task; the
  numbering then runs over those ``k`` rows.
* :func:`rank_all` numbers a whole table. By default it uses one window over
  the table, which Spark runs in a single task: right for tables bounded by a
  small key space (teams, or a micro-batch's totals). With ``distributed`` it
  calls :func:`number_rows` instead, which never gathers the table in one task.
* :func:`number_rows` sorts globally (range partitions), pins the sorted rows
  with a checkpoint in the shared checkpoint dir, and numbers each row as the
  row count of earlier partitions plus its place in its own.
* :func:`rank_within` numbers rows inside each group (``partitionBy``), so the
  work spreads over the groups; with ``k`` it keeps the first ``k`` per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in ``rank``."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_all(df: DataFrame, order: list[Column], distributed: bool = False) -> DataFrame:
    """Number every row of an aggregated table from 1 by ``order`` into ``rank``."""
    if distributed:
        return number_rows(df, order, "rank", start=1)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def number_rows(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Number rows by ``order`` from ``start`` without gathering them in one task.

    The sorted rows are checkpointed before the ids are read twice (for the
    per-partition counts and for the numbering): ids taken after a shuffle are
    only stable once the rows are pinned, and the checkpoint also lets a lost
    executor's work be recomputed from the pinned rows. Rows with equal sort
    keys get consecutive numbers in an arbitrary order.
    """
    ordered = df.orderBy(*order)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_id")
    ).checkpoint()
    sizes = tagged.groupBy("_p").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    numbered = tagged.join(F.broadcast(offsets), "_p")
    position = F.col("_base") + F.col("_id") - F.col("_first") + start
    return numbered.select(*df.columns, position.cast("long").alias(name))


def rank_within(df: DataFrame, by: list[str], order: list[Column], k: int | None = None) -> DataFrame:
    """Number rows from 1 within each ``by`` group; keep the first ``k`` when given."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
    )
    return ranked.where(F.col("rank") <= k) if k is not None else ranked


def attach_row(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row.

    The one-row side is broadcast, so this is a map-side join with no shuffle.
    """
    one = F.lit(1).alias("_one")
    return rows.select("*", one).join(F.broadcast(one_row.select("*", one)), "_one").drop("_one")
