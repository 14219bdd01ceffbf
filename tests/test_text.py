"""Edge cases of the two tokenizers, the cleaner and the normalizer."""

from __future__ import annotations

import unicodedata

import pytest
from frames import data_dir, plan_text
from terrace.operators import text as TX
from terrace.plans import words


def _one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no int, value string")


WORD_CASES = [
    ("abc中文", ["abc", "中文"], ["abc中文"]),
    ("Café déjà", ["Caf", "d", "j"], ["caf", "d", "j"]),
    ("it's 'q' real-time", ["it's", "'q'", "real", "time"], ["it's", "'q'", "real", "time"]),
    ("a_b 3.14", ["a", "b", "3", "14"], ["a", "b", "3", "14"]),
    ("don’t", ["don", "t"], ["don", "t"]),
    ("ＡＢＣ", [], []),
    ("   ", [], []),
    ("", [], []),
    (None, [], []),
    ("Tab\there\r", ["Tab", "here"], ["tab", "here"]),
]


@pytest.mark.parametrize("text,want_words,want_terms", WORD_CASES)
def test_words_and_terms(spark, text, want_words, want_terms):
    df = _one_col(spark, [text])
    got_words = [r.token for r in TX.tokenize(df, "value", keep=["line_no"]).orderBy("pos").collect()]
    got_terms = [r.token for r in TX.terms(df, "value").collect()]
    cleaned = TX.split_terms(TX.clean_lines(df, "value", keep=["line_no"]), "line", keep=["line_no"])
    got_split = [r.token for r in cleaned.orderBy("term_index").collect()]
    assert got_words == want_words
    assert got_terms == want_terms
    assert got_split == want_terms


def test_clean_lines_keeps_length_and_space_lines(spark):
    df = _one_col(spark, ["  \t ", "", "Ünïcode—dash", "KK"])
    rows = {r.line_no: r.line for r in TX.clean_lines(df, "value", keep=["line_no"]).collect()}
    assert rows[0] == "  \t "
    assert 1 not in rows
    assert rows[2] == " n code dash"
    # The Kelvin sign lowercases to an ASCII k, yet it is not an ASCII letter: it becomes a space.
    assert rows[3] == "k "
    assert all(len(v) == len(o) for v, o in [(rows[2], "Ünïcode—dash"), (rows[3], "KK")])


NORMALIZE_CASES = [
    ("“Ｆｕｌｌ”", "full"),
    ("ﬁne!", "fine"),
    ("--It's--", "it's"),
    ("²", "2"),
    ("x²", "x2"),
    ("café", "caf"),
    ("naïve", "naïve"),
    ("中文", ""),
    ("!!", ""),
]


@pytest.mark.parametrize("token,want", NORMALIZE_CASES)
def test_normalize_examples(spark, token, want):
    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(TX.normalize_column("t").alias("n")).first().n == want


def test_normalize_null_is_empty(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(TX.normalize_column("t").alias("n")).first().n == ""


def _brute_normalize(token: str) -> str:
    t = unicodedata.normalize("NFKC", token).strip().lower()
    start, end = 0, len(t)
    while start < end and not ("a" <= t[start] <= "z" or "0" <= t[start] <= "9"):
        start += 1
    while end > start and not ("a" <= t[end - 1] <= "z" or "0" <= t[end - 1] <= "9"):
        end -= 1
    return t[start:end]


def test_normalize_tokens_equals_brute_force(spark):
    """Every token of the small corpus against a plain-Python normalizer."""
    got = words.normalize_tokens(spark, data_dir("sf0.01")).collect()
    assert got
    bad = [(r.token, r.normalized) for r in got if r.normalized != _brute_normalize(r.token)]
    assert not bad, bad[:10]
    ws = " \t\n\x0b\x0c\r"
    for r in got[:2000]:
        assert r.token and not any(c in ws for c in r.token)


def test_text_totals_empty_input(spark):
    df = spark.createDataFrame([], "value string")
    row = TX.text_totals(df, "value").first()
    assert (row.total_lines, row.total_words) == (0, 0)
    assert TX.word_report(df, "value").count() == 0


def test_top_terms_tie_break(spark):
    df = _one_col(spark, ["b a c", "a b", "c"])
    got = [(r.rank, r.token, r["count"]) for r in TX.top_terms(TX.term_frequencies(df, "value"), 2).collect()]
    assert sorted(got) == [(1, "a", 2), (2, "b", 2)]


def test_word_report_counts_each_repeat(spark):
    df = _one_col(spark, ["the cat", "the cat", "", "  "])
    rows = TX.word_report(df, "value").orderBy("rank").collect()
    assert [(r.token, r["count"]) for r in rows] == [("cat", 2), ("the", 2)]
    assert {(r.total_lines, r.total_words) for r in rows} == {(4, 4)}


def test_document_top_terms_plan_is_bounded(spark, sf0001):
    plan = plan_text(words.document_top_terms(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<text:string>" in plan
    assert "partial_count" in plan


def test_only_the_normalizer_runs_python(spark, sf0001):
    for job in (words.word_report, words.top_terms, words.file_word_report):
        plan = plan_text(job(spark, sf0001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan_text(words.normalize_tokens(spark, sf0001))


def test_terms_lowercase_after_extraction(spark):
    df = _one_col(spark, ["İstanbul ABC"])
    assert [r.token for r in TX.terms(df, "value").collect()] == ["stanbul", "abc"]


def test_word_term_gaps(spark):
    df = _one_col(spark, ["abc中文 x", "plain words", "a-b"])
    got = {(r.line_no, r.words, r.terms) for r in TX.word_term_gaps(df, "value", keep=["line_no"]).collect()}
    assert got == {(0, 3, 2)}

