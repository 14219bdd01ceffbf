"""Data-quality jobs: validation writes clean and quarantined records apart."""

from __future__ import annotations

from frames import data_dir
from terrace.sources.tables import read_table


def test_validate_posts_splits_clean_and_quarantined_rows(spark, scratch):
    from terrace.plans import quality

    folder = data_dir("odd")
    quarantined = quality.validate_posts(spark, folder, out=scratch).count()
    valid = spark.read.parquet(f"{scratch}/valid")
    assert valid.columns == ["file_name", "id", "timestamp", "user", "text", "country"]
    assert valid.count() + quarantined == read_table(spark, folder, "tweets").count()
