"""Divergence of sources against exact sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from terrace.llm import source_audit

SCHEMA = "text string, lang string, source string, rows long, term string, held int"


def _expected(rows, top):
    tf = {}
    df = {}
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)
        tf.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        df.setdefault(lang, Counter()).update(set(terms))
    for lang, sources in tf.items():
        kept = sorted(t for t, n in df[lang].items() if n >= 3)
        whole = sum(sources.values(), Counter())

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 1) // (total + len(kept)) for t in kept}

        share = {s: shares(c) for s, c in sources.items()}
        q_lang = shares(whole)
        gap = lambda p, q: (p - q) * (p - q) // q
        for s, p in share.items():
            pairs = [(o, sum(gap(p[t], q[t]) for t in kept)) for o, q in share.items() if o != s]
            terms = [(t, gap(p[t], q_lang[t])) for t in kept if sources[s][t] and p[t] > q_lang[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                for rank, (item, value) in enumerate(items if part == "pair" else items[:top], 1):
                    yield lang, s, part, item, value, rank


@pytest.mark.parametrize("held_terms", [source_audit._HELD_TERMS, 20])
def test_matches_sums_over_all_terms(spark, monkeypatch, held_terms):
    monkeypatch.setattr(source_audit, "_HELD_TERMS", held_terms)
    monkeypatch.setattr(source_audit, "TOP_TERMS", 9)
    rng = random.Random(4)
    words = [f"w{c}" for c in "abcdefghijklmnopqrst"] + ["Été", "中文", "DON'T", "x" * 3000]
    rows = [(None, None, None), ("", "en", "empty"), ("1 2 3", "en", "numbers"), ("once", "fr", "s1"), ("lone", "it", "s")]
    for _ in range(150):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "ş", None])
        rows.append((" ".join(rng.choices(words, range(1, len(words) + 1), k=12)), lang, source))
    rows += rows[-3:] * 5 + [(rows[-1][0], "en", s) for s in ("s1", "s1", "s2")]
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(4)
    got = source_audit.source_divergence(docs).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(rows, 9))


def test_empty_table_gives_no_rows(make_docs):
    assert source_audit.source_divergence(make_docs(["x"]).limit(0)).collect() == []
