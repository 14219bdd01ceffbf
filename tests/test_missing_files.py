"""Alerts for listed files whose posts don't arrive within the hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from terrace.sources.tables import read_table_stream
from terrace.streaming.missing_files import start_missing_file_alerts

DAY = datetime(2026, 6, 1)
# Hours at which files were listed and at which their posts arrived.
LISTED = {"on time": 0, "late": 0.5, "never": 1, "at the limit": 2, "too early": 3, "still waiting": 9.5, "last": 10}
ARRIVED = [("on time", 0), ("on time", 0.9), ("on time", 5), ("late", 1.6), ("at the limit", 3), ("too early", 2.9), ("unlisted", 4), ("last", 10)]


def test_files_without_posts_in_time_are_written_once(spark, scratch):
    at = lambda h: DAY + timedelta(hours=h)
    tables = {
        "listed": ([(f, at(h)) for f, h in LISTED.items()], "file_name string, modified_at timestamp_ntz"),
        "arrived": ([(f, at(h)) for f, h in ARRIVED], "file_name string, arrived_at timestamp_ntz"),
    }
    # The second part is read by a run of its own, which goes on from the checkpoint.
    for from_hour, to_hour in [(0, 2.95), (2.95, 24)]:
        for name, (rows, schema) in tables.items():
            part = [r for r in rows if at(from_hour) <= r[1] < at(to_hour)]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        streams = [read_table_stream(spark, scratch, name) for name in tables]
        query = start_missing_file_alerts(*streams, f"{scratch}/out", f"{scratch}/ckpt", available_now=True, state_partitions=2)
        assert query.awaitTermination(120)
    found = spark.read.schema("file_name string, modified_at timestamp_ntz").parquet(f"{scratch}/out/*").collect()
    assert sorted(map(tuple, found)) == [(f, at(LISTED[f])) for f in ("late", "never", "too early")]


def test_posts_that_arrive_together_are_remembered_once(spark, scratch):
    posts = [("a", DAY)] * 300 + [("b", DAY + timedelta(hours=0.1))] * 200
    tables = {
        "listed": ([("a", DAY), ("b", DAY)], "file_name string, modified_at timestamp_ntz"),
        "arrived": (posts, "file_name string, arrived_at timestamp_ntz"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    streams = [read_table_stream(spark, scratch, name) for name in tables]
    query = start_missing_file_alerts(*streams, f"{scratch}/out", f"{scratch}/ckpt", available_now=True, state_partitions=2)
    assert query.awaitTermination(120)
    kept = [sum(op.numRowsTotal for op in p.stateOperators) for p in query.recentProgress]
    assert 0 < max(kept) <= 6
