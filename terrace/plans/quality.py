"""Data-quality jobs over the dropped post files and their listing.

``drop_files`` lists each landed file with its landing time and producer;
``tweets`` holds the records each file delivered. Joins between the two are
plain equi-joins on ``file_name``: the listing grows with the data, so no side
is forced to broadcast and Spark (with adaptive execution) picks the strategy
from the actual sizes. Per-file counts are aggregated before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.posts import POST_COLUMNS, parse_post_time, utc_micros_of_local, valid_post_times
from terrace.plans.workspace import run_folder, staged
from terrace.sources.tables import read_table, read_text_table, read_vocabulary

POST_ROW = ["file_name", *POST_COLUMNS]
HOUR_MICROS = 3_600_000_000


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "tweets")


def _rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return _posts(spark, folder).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_post_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records repeated inside one file: the six columns and ``copies`` (> 1)."""
    grouped = _posts(spark, folder).groupBy(*POST_ROW).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") > 1)


def post_problems(posts: DataFrame, vocab) -> DataFrame:
    """Add ``problems``: what is wrong with each record, in a fixed order."""
    ts, text = F.col("timestamp"), F.col("text")

    def blank(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    checks = [
        ("id_missing", F.col("id").isNull()),
        ("timestamp_missing", blank("timestamp")),
        ("timestamp_invalid", ~blank("timestamp") & parse_post_time(ts).isNull()),
        ("user_missing", blank("user")),
        ("text_missing", blank("text")),
        ("no_tag", ~blank("text") & ~vocab.has_tag(text)),
        ("country_missing", blank("country")),
    ]
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return posts.withColumn("problems", F.filter(found, lambda p: p.isNotNull()))


def validate_posts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine failing records with their problems; pass clean ones on unchanged.

    Each output is written from its own scan, so no copy of the table is held
    in between: clean records go to ``<out>/valid`` with their six columns unchanged, and
    failing ones to ``<out>/quarantine`` with their ``problems`` added. ``out``
    is a fresh folder under the shared checkpoint dir by default. Returns the
    quarantine: ``file_name, id, problems``.
    """
    vocab = read_vocabulary(spark, folder)
    checked = post_problems(_posts(spark, folder).select(*POST_ROW), vocab)
    root = out or run_folder(spark, "validated_posts")
    checked.where(F.size("problems") == 0).select(*POST_ROW).write.parquet(f"{root}/valid")
    checked.where(F.size("problems") > 0).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("file_name", "id", "problems")


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files against delivering files: ``file_name, listed, modified_at, rows, status``."""
    listing = read_table(spark, folder, "drop_files").select(
        "file_name", "modified_at", F.lit(True).alias("_listed")
    )
    joined = listing.join(_rows_per_file(spark, folder), "file_name", "full")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    status = F.when(~listed, F.lit("unlisted")).when(rows == 0, F.lit("empty")).otherwise(F.lit("ok"))
    return joined.select("file_name", listed.alias("listed"), "modified_at", rows.alias("rows"), status.alias("status"))


def late_posts(spark: SparkSession, folder: str, window_hours: float = 1.0) -> DataFrame:
    """Records that reached their file more than ``window_hours`` after they were written.

    Columns: ``file_name, id, timestamp, modified_at, lag_seconds``.
    """
    posts = _posts(spark, folder).select("file_name", "id", "timestamp")
    posts = posts.select("*", F.explode(valid_post_times("timestamp")).alias("_t"))
    listing = read_table(spark, folder, "drop_files").select("file_name", "modified_at")
    joined = posts.join(listing, "file_name")
    lag = (utc_micros_of_local("modified_at") - F.col("_t")).cast("double") / 1e6
    out = joined.select("file_name", "id", "timestamp", "modified_at", lag.alias("lag_seconds"))
    return out.where(F.col("lag_seconds") > window_hours * 3600.0)


def hour_of(instant_micros):
    """The UTC hour (as a timestamp) holding an instant given in epoch microseconds."""
    return F.timestamp_seconds(F.floor(instant_micros / HOUR_MICROS) * 3600)


def hourly_team_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per team per UTC hour of posting time: ``hour, team, mentions``."""
    from terrace.operators.mentions import enrich_posts

    vocab = read_vocabulary(spark, folder)
    posts = _posts(spark, folder).select("timestamp", "text", "country")
    timed = posts.select("*", F.explode(valid_post_times("timestamp")).alias("_t"))
    enriched = enrich_posts(timed, vocab)
    return enriched.groupBy(hour_of(F.col("_t")).alias("hour"), "team").agg(
        F.count(F.lit(1)).alias("mentions")
    )


def file_contents(posts: DataFrame) -> DataFrame:
    """What each file holds, whatever the order and ids of its rows: ``file_name, posts, content``.

    Every row gives a SHA-256 digest, and ``content`` is the sum of the
    digests, in four parts. Sums are built up in every task, so a file of any
    size is compared without bringing its rows together.
    """
    # Null fields are left out of the JSON text, which tells them from empty ones.
    digest = F.sha2(F.to_json(F.struct("timestamp", "user", "text", "country")), 256)
    part = lambda i: F.conv(F.substring("_digest", 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)")
    return posts.select("file_name", digest.alias("_digest")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("posts"), F.concat_ws(" ", *[F.sum(part(i)).cast("string") for i in range(4)]).alias("content")
    )


def redropped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files that repeat the posts of one that landed earlier: ``file_name, original, posts``."""
    listing = read_table(spark, folder, "drop_files").select("file_name", "modified_at")
    files = staged(listing.join(file_contents(_posts(spark, folder)), "file_name"), "file_contents")
    same = files.groupBy("posts", "content").agg(
        F.min_by("file_name", F.struct("modified_at", "file_name")).alias("original"), F.count(F.lit(1)).alias("_files")
    )
    originals = staged(same.where("_files > 1").drop("_files"), "repeated_contents")
    repeated = files.join(originals, ["posts", "content"]).where(F.col("file_name") != F.col("original"))
    return repeated.select("file_name", "original", "posts")


def producer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer: ``files, empty_files, posts, first_drop, last_drop`` over listed files."""
    listing = read_table(spark, folder, "drop_files").select("file_name", "modified_at", "producer")
    per_file = listing.join(_rows_per_file(spark, folder), "file_name", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return per_file.groupBy("producer").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum((rows == 0).cast("long")).cast("long").alias("empty_files"),
        F.sum(rows).cast("long").alias("posts"),
        F.min("modified_at").alias("first_drop"),
        F.max("modified_at").alias("last_drop"),
    )
