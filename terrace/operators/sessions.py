"""Sittings of an account: runs of posts with less than a given gap between them.

Posts are first counted in slots of half that gap. All posts of a slot belong
to one session, so a slot is reduced to its first post, its last post and their
number before anything is shuffled, and an account that posts around the clock
is a few rows an hour. Slots can be merged in any order, which makes them the
state of a stream as well: late posts find their slot, even if that closes the
gap between two sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.posts import valid_post_times

GAP_SECONDS = 1800


def post_slots(posts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``user, slot, first, last, posts`` of posts with a ``user`` and a valid ``timestamp``; for tables and streams."""
    timed = posts.where("user IS NOT NULL AND user <> ''").select("user", F.explode(valid_post_times("timestamp")).alias("t"))
    slots = timed.groupBy("user", F.floor(F.col("t") / (gap_seconds * 500_000)).alias("slot"))
    return slots.agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("posts"))


def sessions(slots: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``user, started_at, ended_at, posts``: slots joined to sessions where less than the gap lies between them."""
    in_order = Window.partitionBy("user").orderBy("slot")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap_seconds * 1_000_000, F.lit(True))
    numbered = slots.withColumn("apart", apart.cast("int")).withColumn("session", F.sum("apart").over(in_order))
    merged = numbered.groupBy("user", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("posts").alias("posts")
    )
    return merged.select(
        "user", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "posts"
    )
