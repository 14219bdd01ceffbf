"""As-of joins: for each event, the last of a series of states at or before its time.

Time is cut into blocks. A block holds the states that began in it, in order,
and the last state from before it, which is carried over any number of blocks
without one. Events then meet their block in an equi-join and pick their state
from its short list, so neither side is ever sorted as a whole, and a block
with very many events is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 60


def last_before(events: DataFrame, states: DataFrame, time: str, value: str, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``events`` with the column ``value``: that of the last state at or before the event, null if there is none.

    ``time`` is a column of microseconds in both tables; events without a time
    are dropped. Of states that begin at the same time, the one with the
    largest ``value`` holds. Choose ``block_seconds`` so that few states begin
    in a block. One row per block that has events or states is kept in order in
    a single task: half a million a year at one minute.
    """
    block = F.floor(F.col(time) / (block_seconds * 1_000_000)).alias("_block")
    states = states.select(block, F.struct(F.col(time).alias("at"), F.col(value).alias("is")).alias("_state"))
    begun = states.groupBy("_block").agg(F.array_sort(F.collect_list("_state")).alias("_begun"))
    events = events.select("*", block).where("_block IS NOT NULL")
    blocks = events.select("_block").distinct().join(begun, "_block", "full")
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.try_element_at("_begun", F.lit(-1)), ignorenulls=True).over(before)
    blocks = blocks.withColumn("_carried", carried).checkpoint()
    within = F.try_element_at(F.filter("_begun", lambda s: s["at"] <= F.col(time)), F.lit(-1))
    joined = events.join(blocks, "_block").withColumn("_state", F.coalesce(within, "_carried"))
    return joined.select(*[c for c in events.columns if c != "_block"], F.col("_state.is").alias(value))
