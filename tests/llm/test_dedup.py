"""Exact and near duplicates and connected components against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from terrace.llm import exact_dedup, simhash
from terrace.llm.components import connected_components

RNG = random.Random(5)
WORDS = [f"w{i}" for i in range(300)]
LONG = " ".join(RNG.choice(WORDS) + ("." if RNG.random() < 0.1 else "") for _ in range(40_000))
TEXTS = [None, "", " ", "\n\t ", "One  two", "One two", "one two", "Ünï", LONG, LONG.replace(" ", "\n"), LONG[:-1] + "!"]


def test_exact_duplicates_match_grouping_by_text(make_docs):
    rows = list(enumerate(TEXTS)) + [(20, "One two"), (20, "One two"), (None, "One two"), (None, "alone")]
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    want = sorted(
        (str(i), str(min((m for m in members if m is not None), default=None)), len(members), hashlib.sha256(t.encode()).hexdigest())
        for t, members in groups.items()
        for i in members
    )
    got = exact_dedup.exact_duplicates(make_docs(rows)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_chunks_cover_the_text(make_docs):
    chunks = F.regexp_extract_all("text", F.lit(exact_dedup._CHUNK), F.lit(0))
    docs = make_docs([LONG, "x" * 9000, "a. b", "。" * 3000]).select("text", chunks.alias("chunks")).collect()
    assert all("".join(r.chunks) == r.text for r in docs)


def test_clashing_chunk_identifiers_are_drawn_anew(make_docs):
    def weak(chunk, seed):
        return exact_dedup.chunk_id(chunk, seed) if seed else F.struct(F.length(chunk).cast("long"), F.lit(0).cast("long"))

    docs = make_docs(["aaa", "bbb", "aaa"])
    assert exact_dedup.verified_seed(docs.select(F.col("text").alias("chunk")), weak) == 1
    assert sorted(r.group_size for r in exact_dedup.exact_duplicates(docs, identify=weak).collect()) == [1, 2, 2]


def _fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("share_size", [simhash.SHARE_SIZE, 4])
def test_near_duplicates_match_brute_force(make_docs, monkeypatch, share_size):
    monkeypatch.setattr(simhash, "TEXT_BLOCK", 1000)
    monkeypatch.setattr(simhash, "SHARE_SIZE", share_size)
    base = LONG.split()[:400]
    near = []
    for _ in range(40):
        words = list(base)
        words[RNG.randrange(400)] = "changed"
        near.append(" ".join(words))
    texts = TEXTS + near + ["".join(RNG.choice("ab ") for _ in range(30)) for _ in range(60)]
    prints = [_fingerprint(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
    group = _components(range(len(texts)), links)
    got = simhash.near_duplicates(make_docs(texts)).collect()
    assert sorted(map(tuple, got)) == [(i, f"{p:016x}", group[i]) for i, p in enumerate(prints)]
    assert len(set(group.values())) < len(texts) - 20


def test_trie_join_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 32, (20, 60), dtype=np.uint64)
    keys = np.unique(np.r_[centre, (centre[:, None] ^ flips).ravel(), (centre[:, None] ^ flips ^ np.roll(flips, 1, 1)).ravel()])
    for max_bits in (0, 1, 2):
        got = {tuple(sorted(p)) for a, b in simhash.close_pairs(keys, 32, max_bits, frontier=64) for p in zip(a.tolist(), b.tolist())}
        want = {
            (i, j)
            for i, j in combinations(range(len(keys)), 2)
            if int(keys[i] ^ keys[j]).bit_count() <= max_bits and keys[i] >> np.uint64(32) == keys[j] >> np.uint64(32)
        }
        assert got == want


def test_a_family_with_a_common_half_is_dealt_out_by_more_bits(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARE_SIZE", 16)
    rng = np.random.default_rng(2)
    near = np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 32, (400, 4)), axis=1) ^ np.int64(-5 << 40)
    prints = np.unique(np.r_[near, rng.integers(-(1 << 63), 1 << 63, 100)]).tolist()
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    close = [(a, b) for a, b in combinations(prints, 2) if bits(a, b) <= 2]
    assert len(close) > 100
    assert _components(prints, found) == _components(prints, close)


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 40)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, *range(10, 40)]}, 8: 8, 9: 8}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(make_docs):
    none = make_docs(["x"]).where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
