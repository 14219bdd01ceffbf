"""Daily standings: each day's run adds the newly landed files to the totals saved before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import mentions as M
from terrace.plans.workspace import run_folder
from terrace.sources.snapshots import committed_versions, write_version
from terrace.sources.tables import read_table, read_vocabulary

KEYS = ["team", "country"]
STANDINGS_SCHEMA = "day date, team string, country string, mentions bigint"


def daily_mentions(posts: DataFrame, listing: DataFrame, vocab) -> DataFrame:
    """Mentions in the listed files by landing date: ``day, team, country, mentions``."""
    per_file = M.mention_counts(M.enrich_posts(posts.select("file_name", "text", "country"), vocab), ["file_name", *KEYS])
    landed = listing.select("file_name", F.to_date("modified_at").alias("day"))
    return per_file.join(landed, "file_name").groupBy("day", *KEYS).agg(F.sum("mentions").alias("mentions"))


def add_day(day: date, mentions: DataFrame, saved: DataFrame, out: str) -> str:
    """One daily run: commit ``saved`` totals plus the day's ``mentions`` under ``out``; returns the new version.

    ``saved`` are the totals of the latest day before. A day that is run again
    starts from the same ones, so its files are added once.
    """
    totals = M.merge_counts(saved, mentions).select(F.lit(day).alias("day"), *KEYS, "mentions")
    return write_version(totals, f"{out}/landed-{day}")


def saved_before(spark: SparkSession, day: date, days: list[date], out: str) -> DataFrame | None:
    """The totals that the latest run for one of ``days`` before ``day`` saved, or None."""
    for earlier in sorted((d for d in days if d < day), reverse=True):
        if versions := committed_versions(spark, f"{out}/landed-{earlier}"):
            return spark.read.schema(STANDINGS_SCHEMA).parquet(versions[-1])
    return None


def daily_standings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The totals saved on each day with a listed file: ``day, team, country, mentions``.

    The first run starts from the table ``standings_snapshot``. Posts are read
    once: their counts are written by day, and each run reads its own day.
    """
    root = out or run_folder(spark, "daily_standings")
    listing = read_table(spark, folder, "drop_files")
    counts = run_folder(spark, "daily_mentions")
    added = daily_mentions(read_table(spark, folder, "tweets"), listing, read_vocabulary(spark, folder))
    added.hint("rebalance", "day").write.partitionBy("day").parquet(counts)
    mentions = spark.read.schema(STANDINGS_SCHEMA).parquet(counts)
    # One row per calendar day.
    days = [r[0] for r in listing.select(F.to_date("modified_at").alias("day")).distinct().orderBy("day").collect()]
    versions = []
    for day in days:
        saved = saved_before(spark, day, days, root)
        saved = read_table(spark, folder, "standings_snapshot") if saved is None else saved
        versions.append(add_day(day, mentions.where(F.col("day") == F.lit(day)), saved, root))
    if not versions:
        return spark.createDataFrame([], STANDINGS_SCHEMA)
    return spark.read.schema(STANDINGS_SCHEMA).parquet(*versions)
