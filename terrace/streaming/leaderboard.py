"""The continuous mention leaderboard on Structured Streaming.

Posts arrive as CSV files dropped into a folder. The per-post steps (match,
look up, default the country) are the batch operators, applied to the stream.
Totals are a streaming aggregation, so they live in Spark's checkpointed state
store: a restart on the same checkpoint keeps them and reads no finished file
again. After every micro-batch the sink ranks the full totals and writes the
ranking to ``<out>/batch_id=<n>``, replacing that folder, so a batch replayed
after a failure leaves exactly one copy of its ranking.

Ranking needs a window over all totals, which Spark rejects on a streaming
DataFrame; it therefore runs inside ``foreachBatch`` on the batch of totals,
whose size is bounded by the key space (teams x countries), not by the posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.posts import POST_COLUMNS
from terrace.functions.tags import Vocabulary
from terrace.operators import mentions as M
from terrace.sources.csv_posts import read_posts_stream
from terrace.sources.snapshots import committed_numbers

KEYS = M.LEADERBOARD_KEYS

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set.

    The default provider holds all state in executor memory; a deduplicating
    stream remembers every post it has seen, which outgrows memory at scale.
    A checkpoint records its provider, so a restarted query keeps its own.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)


def start_with_state_partitions(writer, spark: SparkSession, partitions: int | None):
    """Start a stream whose state is split into ``partitions`` (fixed by its first checkpoint).

    A stateful query takes its state partition count from the session when it
    first starts and keeps it for the life of its checkpoint. A leaderboard's
    keys (teams x countries) are few whatever the data volume, so a small count
    avoids running hundreds of near-empty state tasks per micro-batch. The
    query clones the session conf when it starts, so the caller's setting is
    restored right after.
    """
    if partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def enriched_stream(
    spark: SparkSession, src: str, vocab: Vocabulary, max_files: int | None = 1, max_bytes: int | None = None
) -> DataFrame:
    """Tagged posts of newly dropped files, with ``team`` and a defaulted ``country``."""
    posts = read_posts_stream(spark, src, max_files, max_bytes).select(*POST_COLUMNS)
    return M.enrich_posts(posts, vocab)


def running_counts(enriched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All-time mentions per key, held in the stream's state; nothing expires."""
    return M.mention_counts(enriched, keys or KEYS)


def publish_ranking(totals: DataFrame, batch_id: int, out: str) -> None:
    """Rank the full totals and write them to ``<out>/batch_id=<n>``, replacing that folder.

    Writing the same batch id again (a replay after a failure) leaves one copy.
    """
    ranked = M.rank_mentions(totals)
    ranked.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")


class RankingPublisher:
    """``foreachBatch`` sink calling :func:`publish_ranking` for every micro-batch."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")

    def __call__(self, totals: DataFrame, batch_id: int) -> None:
        publish_ranking(totals, batch_id, self.out)


def start_leaderboard(
    spark: SparkSession,
    src: str,
    out: str,
    vocab: Vocabulary,
    checkpoint: str,
    trigger_seconds: float | None = 10,
    max_files: int | None = 1,
    available_now: bool = False,
    dedupe: bool = False,
    state_partitions: int | None = 1,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Start the leaderboard: ``max_files`` new files per micro-batch, a ranking after each.

    With ``max_bytes`` a micro-batch takes as many files as hold that much.

    ``available_now`` processes the backlog and stops by itself; otherwise a
    processing-time trigger fires every ``trigger_seconds``. The totals'
    keys are few and ranked together, so they are kept in one state partition
    by default: every further one costs each micro-batch more than it saves.
    With ``dedupe`` the state also remembers every distinct post and grows with
    the data: size ``state_partitions`` to the expected number of posts
    (``None`` keeps the session's shuffle partition count).
    """
    if dedupe:
        prefer_rocksdb_state(spark)
        posts = read_posts_stream(spark, src, max_files, max_bytes).select(*POST_COLUMNS)
        totals = M.distinct_mention_counts(posts, vocab)
    else:
        totals = running_counts(enriched_stream(spark, src, vocab, max_files, max_bytes))
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(RankingPublisher(out))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return start_with_state_partitions(writer, spark, state_partitions)


def live_leaderboard(
    spark: SparkSession, src: str, out: str, vocab: Vocabulary, checkpoint: str, trigger_seconds: float = 10
) -> StreamingQuery:
    """The continuous leaderboard: one new file per micro-batch, a ranking every ``trigger_seconds``.

    Started again on the same ``checkpoint`` it resumes with its totals.
    """
    return start_leaderboard(spark, src, out, vocab, checkpoint, trigger_seconds=trigger_seconds)


def published_rankings(spark: SparkSession, out: str) -> DataFrame:
    """Every published ranking: ``batch_id, rank, team, country, mentions``."""
    df = spark.read.option("basePath", out).parquet(out)
    return df.select(F.col("batch_id").cast("long").alias("batch_id"), "rank", *KEYS, "mentions")


def latest_ranking(spark: SparkSession, out: str) -> DataFrame:
    """The ranking of the highest published batch id: ``rank, team, country, mentions``.

    Only that batch's folder is read. Without any published batch it is empty.
    """
    batches = committed_numbers(spark, out, "batch_id")
    if not batches:
        return spark.createDataFrame([], "rank long, team string, country string, mentions long")
    return spark.read.parquet(f"{out.rstrip('/')}/batch_id={max(batches)}").select("rank", *KEYS, "mentions")


def drain_leaderboard(
    spark: SparkSession,
    src: str,
    out: str,
    vocab: Vocabulary,
    checkpoint: str,
    timeout_seconds: float | None = None,
    dedupe: bool = False,
    state_partitions: int | None = 1,
    max_files: int | None = 1,
    max_bytes: int | None = None,
) -> DataFrame:
    """Process every file already dropped, ``max_files`` or ``max_bytes`` per batch, stop, and return the last ranking.

    Started again on the same ``checkpoint`` it resumes: earlier totals are
    kept, finished files are skipped and only new files are read.
    """
    query = start_leaderboard(
        spark,
        src,
        out,
        vocab,
        checkpoint,
        max_files=max_files,
        available_now=True,
        dedupe=dedupe,
        state_partitions=state_partitions,
        max_bytes=max_bytes,
    )
    try:
        finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
        if finished is False:
            raise TimeoutError("the leaderboard did not drain its backlog in time")
        if query.exception() is not None:
            raise query.exception()
    finally:
        if query.isActive:
            query.stop()
    return latest_ranking(spark, out)
