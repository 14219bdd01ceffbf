"""Removal of repeated passages against a direct reading of the rule."""

from __future__ import annotations

import random
import re

import pytest

from terrace.llm import blocks, repeated_passages


def _left(rows, words):
    """What is left of each text, window by window."""
    texts = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in rows]
    place = [float("inf") if i is None else i for i, _ in rows]
    first: dict[tuple, float] = {}
    for at, held in zip(place, texts):
        for i in range(len(held) - words + 1):
            window = tuple(held[i : i + words])
            first[window] = min(first.get(window, at), at)
    for (doc_id, _), at, held in zip(rows, place, texts):
        gone = set()
        for i in range(len(held) - words + 1):
            if first[tuple(held[i : i + words])] < at:
                gone.update(range(i, i + words))
        yield doc_id, len(held), len(gone), " ".join(w for i, w in enumerate(held) if i not in gone)


def _rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É,", "中文", "x" * 300]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [make(n) for n in (9, 10, 11, 25, 60)]
    texts = [None, "", " \n\t", "one two", " ".join(["same"] * 40), " ".join(["same"] * 25)]
    for _ in range(60):
        parts = [make(rng.randrange(30)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(shared))
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    texts += texts[-5:] * 3 + [texts[-1] + " and more"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return rows + [rows[7], (None, texts[-1]), (None, texts[-1]), (3, texts[8]), (None, " ".join(make(40)))]


@pytest.mark.parametrize(("words", "start_words"), [(10, 5), (10, 2), (10, 10), (25, 4), (1, 1)])
def test_matches_the_rule_on_every_window(make_docs, monkeypatch, words, start_words):
    monkeypatch.setattr(blocks, "BLOCK_CHARS", 100)
    monkeypatch.setattr(repeated_passages, "WORD_BLOCK", 7)
    rows = _rows()
    got = repeated_passages.without_repeats(make_docs(rows), words=words, start_words=start_words).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _left(rows, words)))


def test_long_repeats_and_tables_without_any(spark, make_docs):
    passage = " ".join(f"p{i}" for i in range(30_000))
    got = repeated_passages.without_repeats(make_docs(["a b " + passage, passage + " c", "short"])).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed) for r in got] == [(30_002, 0), (30_001, 30_000), (1, 0)]
    assert got[1].text == "c"
    assert repeated_passages.without_repeats(make_docs(["only one", "and another"])).count() == 2
    assert repeated_passages.without_repeats(make_docs(["x"]).limit(0)).collect() == []
