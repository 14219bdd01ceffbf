"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from terrace.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(counts):
    form, near = {}, {}
    for w in counts:
        close = [v for v in counts if _one_edit(w, v)]
        near[w] = len(close)
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, counts[w], near[w], counts[form[w]] if form[w] else None


def test_variants_match_all_pairs(spark):
    rng = random.Random(8)
    words = {"aaaaa", "aaaa", "aaaaaa", "abaab", "éléve", "élève", "elève", "alone"}
    while len(words) < 400:
        words.add("".join(rng.choice("abé") for _ in range(rng.randrange(3, 8))))
    counts = {w: rng.choice([1, 2, 3, 5, 8, 20, 50]) for w in words}
    # A chain of ever more frequent forms.
    counts |= {"x" * 9 + "y" * i: 2**i for i in range(12)}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    key = lambda r: r[0]
    assert sorted(map(tuple, got), key=key) == sorted(_variants(counts), key=key)


def test_words_as_documents_spell_them(make_docs, monkeypatch):
    monkeypatch.setattr(spelling, "_HELD_WORDS", 50)
    rng = random.Random(2)
    vocabulary = ["Garçon", "ÉCOLE", "the", "house", "House", "HOUSES", "ab", "x" * 5000, "straße", "naïve"]
    vocabulary += ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60)]
    texts = [None, "", "1 2 3", "don't-stop中文going"] + [" ".join(rng.choices(vocabulary, k=30)) for _ in range(200)]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, texts[9])]
    want: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            want[run] += 1
    want = {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    got = {r.word: r.n for r in spelling.spelled_words(make_docs(rows)).collect()}
    assert got == want
    assert any(len(w) == 5 and w not in texts[-1] for w in want)


def test_no_words_give_no_variants(make_docs):
    assert spelling.spelling_variants(spelling.spelled_words(make_docs([None, "a b c"]))).collect() == []
