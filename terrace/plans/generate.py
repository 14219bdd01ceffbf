"""The post producer as Spark jobs: synthesize seeded posts and drop them as CSV files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.synth import PostMaterials, synthesize_posts as _synthesize
from terrace.plans.workspace import run_folder
from terrace.sources.csv_posts import read_posts, write_posts
from terrace.sources.tables import read_table

DEFAULT_SEED = 20260611
DEFAULT_BASE = datetime(2026, 7, 1, 12, 0, 0, tzinfo=timezone.utc)

# Posts of one run of the producer, and rows per dropped file.
DEFAULT_ROWS = 300
ROWS_PER_FILE = 300


def materials(spark: SparkSession, folder: str) -> PostMaterials:
    """Vocabulary, templates and handle stems of the producer."""
    return PostMaterials.from_tables(
        read_table(spark, folder, "teams"),
        read_table(spark, folder, "post_templates"),
        read_table(spark, folder, "handle_stems"),
    )


def _default_rows(spark: SparkSession, folder: str) -> int:
    """As many posts as the delivered tables hold, so generation scales with the data."""
    return read_table(spark, folder, "tweets").count()


def synthesize_posts(
    spark: SparkSession,
    folder: str,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
    base: datetime | int = DEFAULT_BASE,
) -> DataFrame:
    """Seeded posts ``id, timestamp, user, text, country``; ``rows`` defaults to the size of ``tweets``."""
    n = rows if rows is not None else _default_rows(spark, folder)
    return _synthesize(spark, n, materials(spark, folder), seed, base)


def generate_posts(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
    base: datetime | int = DEFAULT_BASE,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Synthesize posts and drop them into ``out`` as CSV files of at most ``rows_per_file`` rows.

    Returns the posts read back from the drop folder.
    """
    parts = min(spark.sparkContext.defaultParallelism, -(-rows // rows_per_file)) or 1
    posts = _synthesize(spark, rows, materials(spark, folder), seed, base, partitions=parts)
    target = out or run_folder(spark, "drop")
    write_posts(posts, target, rows_per_file=rows_per_file)
    return read_posts(spark, target).drop("source_file")


def write_posts_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append every post of ``tweets`` to a CSV folder and read the folder back.

    ``out`` (a fresh folder under the shared checkpoint dir by default) is
    created if missing; the read-back rows equal the input rows, an empty
    string possibly coming back as null.
    """
    target = out or run_folder(spark, "posts_csv")
    write_posts(read_table(spark, folder, "tweets"), target)
    return read_posts(spark, target).drop("source_file")
