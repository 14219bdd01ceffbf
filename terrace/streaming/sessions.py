"""Posting sessions kept up to date while post files land.

The stream's state holds the slots of :func:`terrace.operators.sessions.post_slots`.
Each batch writes the slots it changed; as a slot only ever gains posts, its
current row is the one with the most. Sessions are read from the slots, so
they are the same in whatever order files arrive, and a replayed batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.operators.sessions import post_slots, sessions
from terrace.sources.csv_posts import read_posts_stream
from terrace.streaming.leaderboard import prefer_rocksdb_state, start_with_state_partitions


def start_session_stream(
    spark: SparkSession,
    src: str,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = False,
    trigger_seconds: float = 10,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count posts of files landing in ``src`` by account and slot, and write changed slots to ``out``."""
    prefer_rocksdb_state(spark)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    writer = post_slots(read_posts_stream(spark, src, max_files)).writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return start_with_state_partitions(writer, spark, state_partitions)


def current_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions so far, from the slots written to ``out``."""
    changes = spark.read.option("basePath", out).parquet(out)
    slots = changes.groupBy("user", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("posts").alias("posts")
    )
    return sessions(slots)
