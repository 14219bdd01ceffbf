"""Themes of files with planted words, and influence against a plain walk over the graph."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from terrace.operators.influence import PASSED_ON, influence
from terrace.operators.topics import PASSAGE_LINES, fit_themes, topic_shares

LINES = "file_name string, line_no int, value string"
COUNTS = "user string, team string, mentions long"
THEMES = ["river boat fish net tide harbour", "oven flour bread yeast dough crust", "goal pitch keeper striker corner whistle"]


def _lines(name: str, theme: str, first: int, passages: int, draw: random.Random) -> list[tuple]:
    line = lambda: "the and " + " ".join(draw.choices(theme.split(), k=6))
    return [(name, first + i, line()) for i in range(passages * PASSAGE_LINES)]


def test_files_belong_to_the_themes_of_their_words(spark):
    draw = random.Random(1)
    rows = [r for i in range(9) for r in _lines(f"f{i}", THEMES[i % 3], 1, 2, draw)]
    # One file is three parts of the first theme and one part of the second; another has no telling word.
    rows += _lines("mixed", THEMES[0], 1, 3, draw) + _lines("mixed", THEMES[1], 3 * PASSAGE_LINES + 1, 1, draw)
    rows += [("plain", 1, "the the and"), ("plain", 2, ""), ("plain", 3, None)]
    shares = defaultdict(dict)
    words = {}
    for r in topic_shares(spark.createDataFrame(rows, LINES), topics=3, shown=6).collect():
        shares[r["file_name"]][r["topic"]] = r["share"]
        words[r["topic"]] = set(r["words"])
    topic_of = {i: next(t for t, w in words.items() if w == set(theme.split())) for i, theme in enumerate(THEMES)}
    assert set(shares) == {*(f"f{i}" for i in range(9)), "mixed"}
    assert all(sum(s.values()) == pytest.approx(1) for s in shares.values())
    assert all(shares[f"f{i}"][topic_of[i % 3]] > 0.95 for i in range(9))
    assert shares["mixed"][topic_of[0]] == pytest.approx(0.75, abs=0.05)


def test_themes_hold_the_shares_of_their_words(spark):
    counts = spark.createDataFrame([([0, 1], [3.0, 1.0]), ([2, 3], [1.0, 2.0])] * 200, "words array<int>, counts array<double>")
    themes = fit_themes(counts.repartition(4), words=5, topics=2, passes=20, seed=1)
    assert themes.sum(axis=0) == pytest.approx([1, 1])
    first = themes[0].argmax()
    assert themes[:, first] == pytest.approx([0.75, 0.25, 0, 0, 0], abs=0.001)
    assert themes[:, 1 - first] == pytest.approx([0, 0, 1 / 3, 2 / 3, 0], abs=0.001)


@pytest.mark.parametrize("rows", [[], [("a", 1, None)], [("a", 1, "only one passage")]])
def test_texts_without_telling_words_have_no_themes(spark, rows):
    assert topic_shares(spark.createDataFrame(rows, LINES)).collect() == []


def test_influence_is_where_passing_scores_on_settles(spark):
    draw = random.Random(2)
    counts = {(f"u{draw.randrange(40)}", f"t{min(draw.randrange(9), draw.randrange(9))}"): draw.randint(1, 30) for _ in range(90)}
    counts["alone", "its own team"] = 3
    given, received = defaultdict(float), defaultdict(float)
    for (user, team), n in counts.items():
        given[user] += math.log1p(n)
        received[team] += math.log1p(n)
    score = dict.fromkeys(given, 1.0)
    for _ in range(200):
        teams, accounts = defaultdict(float), dict.fromkeys(given, 1 - PASSED_ON)
        for (user, team), n in counts.items():
            teams[team] += score[user] * math.log1p(n) / given[user]
        for (user, team), n in counts.items():
            accounts[user] += PASSED_ON * teams[team] * math.log1p(n) / received[team]
        score = accounts
    found = influence(spark.createDataFrame([(*pair, n) for pair, n in counts.items()], COUNTS)).collect()
    assert {r["user"]: r["score"] for r in found} == pytest.approx(score, abs=2e-6)
    assert next(r for r in found if r["user"] == "alone")[1:] == (1.0, 1, 3)


def test_no_mentions_give_no_influence(spark):
    assert influence(spark.createDataFrame([], COUNTS)).collect() == []
