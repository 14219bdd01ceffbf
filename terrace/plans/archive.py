"""The post archive: the files of both producers as one clean, typed table of distinct posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.posts import POST_COLUMNS, parse_int32, parse_post_time
from terrace.operators.inbox import FIELD_COUNT, join_lines, split_records
from terrace.plans.workspace import run_folder
from terrace.sources.snapshots import read_latest, write_version
from terrace.sources.tables import read_table

ARCHIVE_COLUMNS = ["id", "posted_at", "user", "text", "country"]
DAY_MICROS = 86_400_000_000


def archive_records(posts: DataFrame, inbox_lines: DataFrame) -> DataFrame:
    """Records of both producers: ``file_name, line_no``, the archive's columns and ``reason``.

    ``reason`` says why a record is rejected (``open_quotes``, ``field_count``
    or ``timestamp``) and is null for a good one. Empty fields are null.
    ``line_no`` is null for records that did not come as lines.
    """
    parsed = posts.select("file_name", F.lit(None).cast("long").alias("line_no"), *POST_COLUMNS, F.lit(None).cast("string").alias("reason"))
    count = F.size("fields")
    split = split_records(join_lines(inbox_lines)).select(
        "file_name",
        "line_no",
        parse_int32(F.get("fields", F.lit(0))).alias("id"),
        *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(POST_COLUMNS) if i],
        F.when(F.col("fields").isNull(), F.lit("open_quotes")).when(count != FIELD_COUNT, F.lit("field_count")).alias("reason"),
    )
    records = parsed.unionByName(split).withColumn("posted_at", parse_post_time("timestamp"))
    return records.select(
        "file_name",
        "line_no",
        "id",
        "posted_at",
        *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("user", "text", "country")],
        F.coalesce("reason", F.when(F.col("posted_at").isNull(), F.lit("timestamp"))).alias("reason"),
    )


def post_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive each distinct post once: ``id, posted_at, user, text, country, copies``.

    Posts go to ``<out>/posts``, partitioned by UTC posting date, and rejected
    records to ``<out>/rejected`` with their file and the reason. Each run
    commits a whole new version of both, so running again over the same files
    leaves the same tables. ``out`` is a fresh folder under the shared
    checkpoint dir by default.
    """
    root = out or run_folder(spark, "post_archive")
    records = archive_records(read_table(spark, folder, "tweets"), read_table(spark, folder, "inbox_lines"))
    write_version(records.where("reason IS NOT NULL").select("file_name", "line_no", "reason"), f"{root}/rejected")
    posts = records.where("reason IS NULL").groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / DAY_MICROS).cast("int"))
    # Rebalancing gives each day a few files of even size, however many tasks counted its posts.
    dated = posts.withColumn("posted_on", day).hint("rebalance", "posted_on")
    write_version(dated, f"{root}/posts", partition_by=("posted_on",))
    return read_latest(spark, f"{root}/posts").select(*ARCHIVE_COLUMNS, "copies")
