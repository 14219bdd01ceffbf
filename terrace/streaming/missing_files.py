"""Alerts for listed files whose posts don't arrive in time.

The listing of dropped files and the posts they deliver are two streams. Each
listed file waits in the stream's state for its first post; once both streams
have moved past its time limit without one, it is written out as an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.posts import utc_micros_of_local
from terrace.streaming.leaderboard import prefer_rocksdb_state, start_with_state_partitions

WAIT_SECONDS = 3600


def missing_files(listed: DataFrame, arrivals: DataFrame, wait_seconds: int = WAIT_SECONDS, delay_seconds: int = 600) -> DataFrame:
    """The rows of ``listed`` whose file delivers no post from its listing until ``wait_seconds`` later.

    ``listed`` is a stream with ``file_name, modified_at``, ``arrivals`` one
    with ``file_name, arrived_at`` and a row for each post. Either may be
    ``delay_seconds`` out of order; rows later than that may be left out.
    """
    at = lambda c: F.timestamp_micros(utc_micros_of_local(c))
    delay, wait = f"{delay_seconds} seconds", F.expr(f"INTERVAL {wait_seconds} SECONDS")
    left = listed.withColumn("_listed_at", at("modified_at")).withWatermark("_listed_at", delay)
    right = arrivals.select(F.col("file_name").alias("_delivered"), at("arrived_at").alias("_arrived_at"))
    # Posts that arrive together say the same of their file: the join remembers them once.
    right = right.withWatermark("_arrived_at", delay).dropDuplicates(["_delivered", "_arrived_at"])
    in_time = F.col("_arrived_at").between(F.col("_listed_at"), F.col("_listed_at") + wait)
    joined = left.join(right, (F.col("file_name") == F.col("_delivered")) & in_time, "left_outer")
    return joined.where(F.col("_delivered").isNull()).select(*listed.columns)


def start_missing_file_alerts(
    listed: DataFrame,
    arrivals: DataFrame,
    out: str,
    checkpoint: str,
    wait_seconds: int = WAIT_SECONDS,
    available_now: bool = False,
    trigger_seconds: float = 10,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the rows of :func:`missing_files` to ``out``, each file once, restarts included."""
    spark = listed.sparkSession
    prefer_rocksdb_state(spark)

    def write(found: DataFrame, batch_id: int) -> None:
        found.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    writer = missing_files(listed, arrivals, wait_seconds).writeStream.outputMode("append").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return start_with_state_partitions(writer, spark, state_partitions)
