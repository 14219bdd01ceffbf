"""Streaming ingestion of dropped text files: raw CSV inboxes and essay word counts.

Both read new files from a folder as a stream; the file source's checkpoint
records every file taken, so no file is ingested twice, also across restarts.

* The inbox ingest numbers each micro-batch's lines, parses them into typed
  post records and writes records and malformed lines to two tables under
  ``batch_id=<n>`` folders. Rewriting a replayed batch replaces its folders,
  so a failure never duplicates rows.
* The term stream keeps all-time term counts in a RocksDB state store and, in
  update mode, writes only the counts a batch changed; the current count of a
  term is its row with the highest batch id. Every so many batches all current
  counts are written together, and earlier changes need not be read any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.operators import inbox as IB
from terrace.operators import text as TX
from terrace.sources.snapshots import committed_numbers
from terrace.sources.text_files import MAX_FILE_AGE, number_lines, read_lines_stream, take_per_batch
from terrace.streaming.leaderboard import prefer_rocksdb_state, start_with_state_partitions

# Batches between two tables of all current term counts.
COMPACT_EVERY = 50

# A file's name is the last part of its path.
BASE_NAME = r"([^/]+)$"


def decoded_path(path: str) -> Column:
    """A file's path as it is named in its folder; Spark reports it with ``%20`` for a space."""
    return F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))


class InboxBatchWriter:
    """``foreachBatch`` sink: parse one batch of raw lines into records and a quarantine."""

    def __init__(self, posts_out: str, quarantine_out: str, file_name_pattern: str = BASE_NAME):
        self.posts_out = posts_out.rstrip("/")
        self.quarantine_out = quarantine_out.rstrip("/")
        self.file_name_pattern = file_name_pattern

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        numbered = number_lines(lines).select(
            F.regexp_extract(decoded_path("file_path"), self.file_name_pattern, 1).alias("file_name"),
            F.col("line_no").cast("int").alias("line_no"),
            "line",
        )
        numbered = numbered.persist()
        try:
            IB.parse_records(numbered).write.mode("overwrite").parquet(f"{self.posts_out}/batch_id={batch_id}")
            IB.quarantine(numbered).write.mode("overwrite").parquet(f"{self.quarantine_out}/batch_id={batch_id}")
        finally:
            numbered.unpersist()


def start_inbox_ingest(
    spark: SparkSession,
    src: str,
    posts_out: str,
    quarantine_out: str,
    checkpoint: str,
    max_files: int | None = 1,
    available_now: bool = False,
    trigger_seconds: float = 10,
    file_name_pattern: str = BASE_NAME,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Continuously turn newly dropped raw CSV files into typed posts, bad lines set aside.

    ``file_name_pattern`` extracts (group 1) the name recorded for a file from its path.
    """
    writer = (
        read_lines_stream(spark, src, max_files, max_bytes)
        .writeStream.foreachBatch(InboxBatchWriter(posts_out, quarantine_out, file_name_pattern))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """Everything an ingest wrote to ``out`` (all batches)."""
    return spark.read.option("basePath", out).parquet(out).drop("batch_id")


class ChangedCountsWriter:
    """``foreachBatch`` sink writing the counts a batch changed under its batch id.

    Every ``compact_every`` batches, the current count of every key is written
    to ``<out>/all/through=<n>``.
    """

    def __init__(self, out: str, key: str = "token", compact_every: int = COMPACT_EVERY):
        self.out, self.key, self.compact_every = out.rstrip("/"), key, compact_every

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.out}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            counts = current_counts(changed.sparkSession, self.out, self.key, before=batch_id)
            counts.write.mode("overwrite").parquet(f"{self.out}/all/through={batch_id}")


def start_term_stream(
    spark: SparkSession,
    src: str,
    out: str,
    checkpoint: str,
    max_files: int | None = 1,
    available_now: bool = False,
    trigger_seconds: float = 10,
    state_partitions: int | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Streaming word count of text files landing in ``src``.

    The state holds every distinct term: size ``state_partitions`` to them
    (``None`` keeps the session's shuffle partition count).
    """
    prefer_rocksdb_state(spark)
    lines = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    counts = TX.term_frequencies(take_per_batch(lines, max_files, max_bytes).text(src), "value")
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(ChangedCountsWriter(out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return start_with_state_partitions(writer, spark, state_partitions)


def current_counts(spark: SparkSession, out: str, key: str = "token", before: int | None = None) -> DataFrame:
    """Latest count of every key written by :class:`ChangedCountsWriter`.

    Reads the newest table of all counts and the changes after it. With
    ``before``, tables of all counts from that batch on are passed over.
    """
    whole = [n for n in committed_numbers(spark, f"{out}/all", "through") if before is None or n < before]
    changes = spark.read.option("basePath", f"{out}/changes").parquet(f"{out}/changes")
    changes = changes.select(key, "count", F.col("batch_id").cast("long").alias("batch_id"))
    if whole:
        counts = spark.read.parquet(f"{out}/all/through={max(whole)}")
        changes = changes.where(F.col("batch_id") > max(whole)).unionByName(
            counts.select(key, "count", F.lit(max(whole)).cast("long").alias("batch_id"))
        )
    latest = changes.groupBy(key).agg(F.max_by("count", "batch_id").alias("count"))
    return latest.select(key, F.col("count").cast("long").alias("count"))
