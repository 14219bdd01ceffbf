"""How long posts take to reach the files, from summaries that can be merged.

Each producer's day is summarised once by a quantile sketch and saved. Longer
periods are answered from the saved summaries, without reading a post again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.posts import utc_micros_of_local, valid_post_times
from terrace.plans.workspace import run_folder
from terrace.sources.tables import read_table

# Values a sketch keeps at its top level. Ranks are off by less than 0.001, and a day of up to so many posts is exact.
SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def save_delay_summaries(posts: DataFrame, listing: DataFrame, out: str) -> None:
    """Write ``producer, day, posts, sketch`` of the delays between posting and landing, in seconds, to ``out``."""
    timed = posts.select("file_name", F.explode(valid_post_times("timestamp")).alias("t"))
    landed = listing.select("file_name", "producer", "modified_at", utc_micros_of_local("modified_at").alias("landed"))
    delays = timed.join(landed, "file_name").select(
        "producer", F.to_date("modified_at").alias("day"), ((F.col("landed") - F.col("t")) / 1e6).alias("delay")
    )
    summaries = delays.groupBy("producer", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.kll_sketch_agg_double("delay", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    summaries.write.mode("overwrite").parquet(out)


def merged_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries of longer periods or groups: one row per ``keys``."""
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    return summaries.groupBy(*keys).agg(F.sum("posts").alias("posts"), merged)


def delay_percentiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Median, 95th and 99th percentile of the delay per producer and day; ``day`` is null for all days together.

    The summaries are kept in ``out``, by default a new folder under the shared
    checkpoint dir. Posts in unlisted files or without a valid time don't count.
    """
    target = out or run_folder(spark, "delays")
    save_delay_summaries(read_table(spark, folder, "tweets"), read_table(spark, folder, "drop_files"), target)
    daily = spark.read.parquet(target)
    overall = merged_summaries(daily, "producer").select("producer", F.lit(None).cast("date").alias("day"), "posts", "sketch")
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return daily.select("producer", "day", "posts", "sketch").union(overall).select("producer", "day", "posts", *quantiles)
