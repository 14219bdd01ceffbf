"""Search index, keywords, phrases and repeated files over a few made-up rows, worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime

from terrace.plans import keywords, quality

LINES = [("a", 1, "Red red hat"), ("a", 2, ""), ("a", 3, "the red hat"), ("b", 1, "The blue-hat"), ("b", 2, "the sea"), ("c", 1, "the hat")]


def _lines(spark, folder):
    spark.createDataFrame(LINES, "file_name string, line_no int, value string").write.parquet(f"{folder}/text_lines.parquet")
    return folder


def test_index_lists_each_line_once(spark, scratch):
    index = keywords.search_index(spark, _lines(spark, scratch), f"{scratch}/index")
    assert sorted(map(tuple, index.where("token IN ('red', 'hat')").collect())) == [
        ("hat", "a", 2, [1, 3]), ("hat", "b", 1, [1]), ("hat", "c", 1, [1]), ("red", "a", 3, [1, 3]),
    ]


def test_words_of_every_file_are_no_keywords(spark, scratch):
    rare = round(math.log(3), 6)
    assert sorted(map(tuple, keywords.file_keywords(spark, _lines(spark, scratch)).collect())) == [
        ("a", 1, "red", 3, round(3 * math.log(3), 6)), ("b", 1, "blue", 1, rare), ("b", 2, "sea", 1, rare),
    ]


def test_phrases_stand_together_more_often_than_chance(spark, scratch):
    # Eight pairs: red red, red hat (twice), the red, the blue, blue hat, the sea, the hat. "the red" is as frequent as by chance.
    found = {(r["first"], r["second"]): r for r in keywords.key_phrases(spark, _lines(spark, scratch)).collect()}
    assert set(found) == {("red", "red"), ("red", "hat"), ("the", "blue"), ("blue", "hat"), ("the", "sea")}
    # "red" comes first in 3 pairs and "hat" second in 4, both at once in 2.
    cells = [(2, 3 * 4), (1, 3 * 4), (2, 5 * 4), (3, 5 * 4)]
    score = 2 * sum(n * math.log(n / (by_chance / 8)) for n, by_chance in cells)
    assert (found["red", "hat"]["count"], found["red", "hat"]["score"]) == (2, round(score, 3))


def test_repeated_files_name_the_first_to_land(spark, scratch):
    post = lambda file, i, text, user="ann": (file, i, "2026-06-01T10:00:00Z", user, text, "RD")
    posts = [
        post("late", 1, "x"), post("late", 2, "y"), post("first", 1, "y"), post("first", 2, "x"), post("later", 7, "x"), post("later", 8, "y"),
        post("part", 1, "x"), post("twice", 1, "x"), post("twice", 1, "x"), post("no user", 1, "x", None), post("unlisted", 1, "x"),
    ]
    hours = {"late": 5, "first": 1, "later": 6, "part": 0, "twice": 7, "no user": 8, "empty": 9, "empty too": 10}
    schema = "file_name string, id int, timestamp string, user string, text string, country string"
    spark.createDataFrame(posts, schema).write.parquet(f"{scratch}/tweets.parquet")
    listing = [(f, datetime(2026, 6, 1, h), "p") for f, h in hours.items()]
    spark.createDataFrame(listing, "file_name string, modified_at timestamp_ntz, producer string").write.parquet(f"{scratch}/drop_files.parquet")
    found = quality.redropped_files(spark, scratch).collect()
    assert sorted(map(tuple, found)) == [("late", "first", 2), ("later", "first", 2)]
