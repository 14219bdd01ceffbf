"""Named Parquet tables under one folder, read with Spark's vectorized reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.functions.tags import Vocabulary


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, as a stream."""
    schema = read_table(spark, folder, name).schema
    # A stream's path must be a folder, unless it is a pattern.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_text_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read a table whose rows carry text to tokenize or match.

    Parquet splits by row group, so a small table written as one row group is
    scanned by a single task. ``partitions`` deals its rows out first; by
    default the table is read as it is, with no extra shuffle.
    """
    df = read_table(spark, folder, name)
    return df.repartition(partitions) if partitions else df


def read_vocabulary(spark: SparkSession, folder: str, name: str = "teams") -> Vocabulary:
    """Load the team vocabulary table into plan constants."""
    return Vocabulary.from_table(read_table(spark, folder, name))
