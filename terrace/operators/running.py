"""Running totals within groups, one of which may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, by: list[str], at: str, value: str, name: str, block: int = 100_000) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``by`` group up to each row.

    ``at`` is an integer column that orders the rows of a group. Groups are cut
    into blocks of ``block`` such numbers: sums run within blocks, and every
    block starts from the total of the earlier ones, so that a large group is
    spread over many tasks. The ``by`` columns and ``at`` hold no nulls.
    """
    blocks_of = [*by, "_block"]
    cut = df.withColumn("_block", F.floor(F.col(at) / block))
    totals = cut.groupBy(*blocks_of).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*blocks_of, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*blocks_of).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.withColumn("_within", F.sum(value).over(within)).join(starts, blocks_of)
    return summed.select(*df.columns, (F.col("_start") + F.col("_within")).cast("long").alias(name))
