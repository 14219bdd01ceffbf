"""Mention, file and text jobs over a handful of made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from terrace.plans import mentions, quality, rankings, words

POSTS = [
    ("f1", 1, "2026-06-01T10:00:00Z", "ann", "go #Red", "RD"),
    ("f1", 1, "2026-06-01T10:00:00Z", "ann", "go #Red", "RD"),
    ("f1", 2, "2026-06-01T10:30:00+00:00", "bob", "#blue and #red", None),
    ("f2", 1, "2026-06-01T08:00:00Z", "ann", "#blue", "RD"),
    ("f2", 2, "n/a", None, "#redder nothing", "BL"),
    ("f3", 1, "2026-06-01T11:00:00+02:00", "bob", "#RED", ""),
]
LISTING = [("f1", "2026-06-01 10:45:00", "p1"), ("f2", "2026-06-01 10:50:00", "p1"), ("f4", "2026-06-02 00:00:00", "p2")]
SAVED = [("Red", "RD", 4), ("Red", "RD", 1), ("Gone", "--", 2), (None, None, 3), (None, None, 1)]
LINES = [("a", 1, "Red red 中文"), ("a", 2, ""), ("b", 1, "red-hot"), ("b", 2, "Hot")]
DOCUMENTS = [(1, "It is\nit"), (2, None), (3, "")]
F1, F2, F4 = datetime(2026, 6, 1, 10, 45), datetime(2026, 6, 1, 10, 50), datetime(2026, 6, 2)

EXPECTED = [
    (mentions.team_ranking, [(1, "Red", 3, 2), (2, "Blue", 2, 2)]),
    (mentions.country_ranking, [(1, "RD", 3, 2), (2, "--", 2, 2)]),
    (mentions.top_posters, [(1, "ann", 3, 3), (2, "bob", 2, 2)]),
    (mentions.top_teams_per_country, [("--", 1, "Blue", 1), ("--", 2, "Red", 1), ("RD", 1, "Red", 2), ("RD", 2, "Blue", 1)]),
    (mentions.user_team_affinity, [("ann", "Red", 2, 3), ("bob", "Blue", 1, 2)]),
    (mentions.batch_mention_deltas, [("f1", "Blue", "--", 1), ("f1", "Red", "RD", 2), ("f2", "Blue", "RD", 1), ("f3", "Red", "--", 1)]),
    (mentions.distinct_post_mentions, [(1, "Blue", "--", 1), (2, "Blue", "RD", 1), (3, "Red", "--", 1), (4, "Red", "RD", 1)]),
    (mentions.leaderboard_by_join, [(1, "Red", "RD", 2), (2, "Blue", "--", 1), (3, "Blue", "RD", 1), (4, "Red", "--", 1)]),
    (mentions.tag_case_variants, [("Blue", "#blue", 2, True), ("Red", "#RED", 1, False), ("Red", "#Red", 2, False)]),
    (quality.duplicate_post_rows, [(*POSTS[0], 2)]),
    (quality.validate_posts, [
        ("f1", 2, ["country_missing"]), ("f2", 2, ["timestamp_invalid", "user_missing", "no_tag"]), ("f3", 1, ["country_missing"]),
    ]),
    (quality.manifest_reconciliation, [
        ("f1", True, F1, 3, "ok"), ("f2", True, F2, 2, "ok"), ("f3", False, None, 1, "unlisted"), ("f4", True, F4, 0, "empty"),
    ]),
    (quality.late_posts, [("f2", 1, "2026-06-01T08:00:00Z", F2, 10200.0)]),
    (quality.hourly_team_mentions, [
        (datetime(2026, 6, 1, 8), "Blue", 1), (datetime(2026, 6, 1, 9), "Red", 1),
        (datetime(2026, 6, 1, 10), "Blue", 1), (datetime(2026, 6, 1, 10), "Red", 2),
    ]),
    (quality.producer_activity, [("p1", 2, 0, 5, F1, F2), ("p2", 1, 1, 0, F4, F4)]),
    (quality.redropped_files, []),
    (mentions.compact_standings, [(None, None, 4, 2, False), ("Gone", "--", 2, 1, False), ("Red", "RD", 5, 2, True)]),
    (rankings.batch_rankings, [
        (0, 1, "Red", "RD", 2), (0, 2, "Blue", "--", 1),
        (1, 1, "Red", "RD", 2), (1, 2, "Blue", "--", 1), (1, 3, "Blue", "RD", 1),
        (2, 1, "Red", "RD", 2), (2, 2, "Blue", "--", 1), (2, 3, "Blue", "RD", 1),
    ]),
    (rankings.rank_movement, [
        (0, "Blue", "--", 2, None, None), (0, "Red", "RD", 1, None, None),
        (1, "Blue", "--", 2, 2, 0), (1, "Blue", "RD", 3, None, None), (1, "Red", "RD", 1, 1, 0),
        (2, "Blue", "--", 2, 2, 0), (2, "Blue", "RD", 3, 3, 0), (2, "Red", "RD", 1, 1, 0),
    ]),
    (words.file_word_report, [("a", 1, "red", 2, 2, 3), ("a", 2, "中文", 1, 2, 3), ("b", 1, "hot", 2, 2, 3), ("b", 2, "red", 1, 2, 3)]),
    (words.term_document_frequency, [("hot", 1, 2), ("red", 2, 3), ("中文", 1, 1)]),
    (words.document_word_report, [(1, "it", 2, 3, 3), (2, "is", 1, 3, 3)]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("tables")
    post = "file_name string, id int, timestamp string, user string, text string, country string"
    listing = spark.createDataFrame(LISTING, "file_name string, modified_at string, producer string")
    tables = {
        "tweets": spark.createDataFrame(POSTS, post),
        "drop_files": listing.withColumn("modified_at", F.to_timestamp_ntz("modified_at")),
        "teams": spark.createDataFrame([("Red", "red", "RD"), ("Blue", "blue", "BL")], "team string, tag string, country string"),
        "standings_snapshot": spark.createDataFrame(SAVED, "team string, country string, mentions long"),
        "text_lines": spark.createDataFrame(LINES, "file_name string, line_no int, value string"),
        "documents": spark.createDataFrame(DOCUMENTS, "doc_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}.parquet")
    return str(out)


@pytest.mark.parametrize("job,rows", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_job_returns_the_rows_worked_out(spark, folder, job, rows):
    nulls_first = lambda row: [(v is not None, v) for v in row]
    assert sorted(map(tuple, job(spark, folder).collect()), key=nulls_first) == sorted(rows, key=nulls_first)
