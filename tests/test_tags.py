"""Hashtag matching: boundaries, case, prefixes, and the join-based matcher.

Texts and vocabularies other than the sample tables are made up for the tests.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from frames import data_dir, plan_text
from terrace.functions.tags import Vocabulary
from terrace.operators import mentions as M
from terrace.sources.tables import read_table, read_vocabulary

RED_BLUE = Vocabulary(tags=("blue", "red"), teams=("Blue Team", "Red Team"))

TAG_CASES = [
    ("#blue #red", "#blue"),
    ("#other #red!", "#red"),
    ("##red", "#red"),
    ("#red#blue", "#red"),
    ("#redé", "#red"),
    ("#RED", "#RED"),
    ("#reddish", ""),
    ("#red_x", ""),
    ("x#red", ""),
    ("#other#red", ""),
    ("#redwood", ""),
    ("wow#red", ""),
    ("", ""),
    (None, None),
]


@pytest.mark.parametrize("text,want", TAG_CASES)
def test_first_tag(spark, text, want):
    df = spark.createDataFrame([(text,)], "text string")
    assert M.extract_tag(df, RED_BLUE).first().matched_hashtag == want


def test_prefix_tags_match_whole_words(spark):
    vocab = Vocabulary(tags=("brenn", "brennlow", "vask", "vaskor"), teams=("Brenn", "Brennlow", "Vask", "Vaskor"))
    df = spark.createDataFrame([("#brennlow",), ("#Vaskor!",), ("#vask_fc",), ("#brennlowx #vask",)], "text string")
    got = [r.matched_hashtag for r in M.extract_tag(df, vocab).collect()]
    assert got == ["#brennlow", "#Vaskor", "", "#vask"]


def test_lookup_ignores_case_and_tagged_split(spark):
    df = spark.createDataFrame([(1, "#RED"), (2, "#Blue and #red"), (3, None), (4, "none")], "id int, text string")
    enriched = M.lookup_team(M.tagged_posts(df, RED_BLUE), RED_BLUE)
    assert {(r.id, r.team) for r in enriched.collect()} == {(1, "Red Team"), (2, "Blue Team")}
    untagged = {r.id for r in M.untagged_posts(df, RED_BLUE).collect()}
    assert untagged == {3, 4}


def test_empty_vocabulary_matches_nothing(spark):
    empty = Vocabulary(tags=(), teams=())
    df = spark.createDataFrame([("#red",), ("",)], "text string")
    assert [r.matched_hashtag for r in M.extract_tag(df, empty).collect()] == ["", ""]


def test_duplicate_tags_rejected(spark):
    teams = spark.createDataFrame([("a", "A", "X"), ("A", "B", "Y")], "tag string, team string, country string")
    with pytest.raises(ValueError):
        Vocabulary.from_table(teams)


def test_large_vocabulary_is_read_whole(spark):
    teams = spark.range(5100).select(F.concat(F.lit("t"), F.col("id").cast("string")).alias("tag"), F.lit("T").alias("team"))
    assert len(Vocabulary.from_table(teams, country_col=None).tags) == 5100


def _brute_first_tag(text, tags):
    if text is None:
        return None
    for m in re.finditer(r"(?<![A-Za-z0-9_])#([A-Za-z0-9_]+)", text):
        if m.group(1).lower() in tags:
            return m.group(0)
    return ""


def test_first_tag_equals_brute_force_on_posts(spark):
    folder = data_dir("odd")
    vocab = read_vocabulary(spark, folder)
    rows = M.extract_tag(read_table(spark, folder, "tweets").select("text"), vocab).collect()
    tags = set(vocab.tags)
    bad = [(r.text, r.matched_hashtag) for r in rows if r.matched_hashtag != _brute_first_tag(r.text, tags)]
    assert not bad, bad[:5]


def test_tag_regex_runs_once_per_post(spark):
    folder = data_dir("sf0.001")
    vocab = read_vocabulary(spark, folder)
    plan = plan_text(M.mention_counts(M.enrich_posts(read_table(spark, folder, "tweets"), vocab)))
    physical = plan.split("== Physical Plan ==")[-1]
    assert physical.count("regexp_extract(") == 1


def test_all_tags_and_pairs(spark):
    df = spark.createDataFrame([("#red #blue #RED",), ("#blue",), ("#red #red",)], "text string")
    counts = {r.team: (r.occurrences, r.posts, r.first) for r in M.all_tag_counts(df, RED_BLUE).collect()}
    assert counts == {"Red Team": (4, 2, 2), "Blue Team": (2, 2, 1)}
    pairs = [(r.team_a, r.team_b, r.posts) for r in M.team_cooccurrence(df, RED_BLUE).collect()]
    assert pairs == [("Blue Team", "Red Team", 1)]


def test_hashtag_frequencies(spark):
    df = spark.createDataFrame([("##Brenn #vaskor! #vask_fc x#brenn",), ("#lunesseé #BRENN",)], "text string")
    vocab = Vocabulary(tags=("brenn", "vaskor"), teams=("Brenn", "Vaskor"))
    got = {(r.hashtag, r["count"], r.posts, r.in_vocabulary) for r in M.hashtag_frequencies(df, vocab).collect()}
    assert got == {("#brenn", 2, 2, True), ("#vaskor", 1, 1, True), ("#vask_fc", 1, 1, False), ("#lunesse", 1, 1, False)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_by_join_equal_inline_counts(spark, scale):
    folder = data_dir(scale)
    posts = read_table(spark, folder, "tweets")
    inline = M.mention_counts(M.enrich_posts(posts, read_vocabulary(spark, folder)))
    joined = M.mention_counts_by_join(posts, read_table(spark, folder, "teams"))
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0


def test_random_vocabularies_against_brute_force(spark):
    """Random prefix-heavy vocabularies and texts: the compiled matcher equals a plain scan."""
    import random

    rng = random.Random(7)
    alphabet = "abc"
    for trial in range(4):
        tags = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(12)})
        vocab = Vocabulary(tags=tuple(tags), teams=tuple(t.upper() for t in tags))
        pieces = ["#", "##", " ", "x", "_", "!", "é", "A", "B", "c", "1"] + [f"#{t}" for t in tags]
        texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(400)]
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
        got = {r.i: r.matched_hashtag for r in M.extract_tag(df, vocab).collect()}
        want = {i: _brute_first_tag(t, set(tags)) for i, t in enumerate(texts)}
        assert got == want, trial


def test_filter_tagged_equals_generator_form(spark):
    df = spark.createDataFrame([(1, "#red x"), (2, "none"), (3, None), (4, "#Blue")], "id int, text string")
    a = M.filter_tagged(M.extract_tag(df, RED_BLUE))
    b = M.tagged_posts(df, RED_BLUE)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())) == [(1, "#red x", "#red"), (4, "#Blue", "#Blue")]


def test_scans_read_only_needed_columns(spark):
    from terrace.plans import mentions as P

    folder = data_dir("sf0.001")
    plan = plan_text(P.mention_counts(spark, folder))
    assert "ReadSchema: struct<text:string,country:string>" in plan
    assert "partial_count" in plan
    plan = plan_text(P.top_posters(spark, folder))
    assert "ReadSchema: struct<user:string,text:string>" in plan
    assert "TakeOrderedAndProject" in plan
