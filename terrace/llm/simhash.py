"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A document's fingerprint has a bit set where over half of its word-shingle
hashes have it set, so documents that share most shingles differ in few bits.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
and every document gets the smallest document id it can reach over links.

Finding the links:

* Equal fingerprints are folded first, so a thousand copies cost one entry.
* Two fingerprints that differ in at most two bits agree on at least two of
  their four 16-bit quarters. For each of the six pairs of quarters, the bits
  are reordered so that this pair leads, and fingerprints are dealt out by the
  leading half. Every link is found in at least one of the six orders.
* Many fingerprints may have the same leading half, as a large family of texts
  has. These are dealt out once more in the same way, by two of the four bytes
  of the other half, after which at most 65,536 can agree. So no share grows
  with the size of such a family.
* Within a share, the fingerprints form a binary trie, held as a sorted array
  whose nodes are index ranges. The trie is joined with itself: pairs of nodes
  descend together, each step adds the bit in which they differ, and a pair is
  dropped once its differing bits exceed the budget. The leading bits have no
  budget, so there a node is only paired with itself.
* A share reports a spanning star per group it finds, never all pairs, and the
  stars are merged across shares as connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.components import connected_components
from terrace.llm.sizes import broadcast_if_small
from terrace.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Fingerprints in one share of the trie join, on average, and the most that may have one leading half
# in common before they are dealt out by more bits. A share takes a few MB.
SHARE_SIZE = 1 << 15

# Text is cut into words about this many bytes at a time, so a text of any length fits in memory.
TEXT_BLOCK = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")

# The six orders of four parts in which the two that must agree lead.
_ORDERS = [pair + tuple(p for p in range(4) if p not in pair) for pair in combinations(range(4), 2)]


def _shingle_blocks(text: bytes, size: int) -> Iterator[list[bytes]]:
    """The word shingles of a text in order, a block at a time; a short text gives its whole word sequence."""
    carry: list[bytes] = []
    start, some = 0, False
    while start < len(text):
        cut = _BLANK.search(text, start + TEXT_BLOCK)
        end = cut.start() if cut else len(text)
        words = carry + text[start:end].lower().split()
        start = end
        if len(words) >= size:
            some = True
            yield [b" ".join(s) for s in zip(*(words[i:] for i in range(size)))]
            words = words[len(words) - size + 1 :]
        carry = words
    if carry and not some:
        yield [b" ".join(carry)]


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words."""
    total, ones = 0, np.zeros(64, np.int64)
    for shingles in _shingle_blocks(text or b"", shingle_words):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print`` (bigint) for every row."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text).cast("binary")).alias("print"))


def close_pairs(keys: np.ndarray, lead: int, max_bits: int, frontier: int = 1 << 18) -> Iterator[tuple]:
    """Index pairs of sorted distinct keys that agree on their ``lead`` first bits and differ in 1..max_bits others.

    Joins the trie of the keys with itself. A node is a range ``[lo, hi)`` of
    keys with a common prefix. At most ``frontier`` node pairs descend at once;
    the rest wait, so memory stays bounded however alike the keys are.
    """
    cuts = np.flatnonzero(np.diff(keys >> np.uint64(64 - lead))) + 1
    lo, hi = np.r_[0, cuts], np.r_[cuts, len(keys)]
    waiting = [(lead, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while waiting:
        depth, pairs = waiting.pop()
        alone = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, alone], pairs[2, alone]
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits)
        yield a[near], b[near]
        pairs = pairs[:, ~alone]
        if pairs.shape[1] > frontier:
            waiting += [(depth, part) for part in np.array_split(pairs, pairs.shape[1] // frontier + 1, axis=1)]
        elif pairs.shape[1]:
            waiting.append((depth + 1, _descend(keys, pairs, np.uint64(63 - depth), max_bits)))


def _descend(keys: np.ndarray, pairs: np.ndarray, bit: np.uint64, max_bits: int) -> np.ndarray:
    """The children of node pairs at one bit, without those over the error budget."""
    a_lo, a_hi, b_lo, b_hi, errors = pairs
    one = np.uint64(1)

    def middle(lo, hi):
        first_one = ((keys[lo] >> bit) | one) << bit
        return np.clip(np.searchsorted(keys, first_one), lo, hi)

    a_mid, b_mid = middle(a_lo, a_hi), middle(b_lo, b_hi)
    itself = a_lo == b_lo
    children = np.concatenate(
        [
            [a_lo, a_mid, b_lo, b_mid, errors],
            [a_mid, a_hi, b_mid, b_hi, errors],
            [a_lo, a_mid, b_mid, b_hi, errors + 1],
            np.array([a_mid, a_hi, b_lo, b_mid, errors + 1])[:, ~itself],
        ],
        axis=1,
    )
    a_lo, a_hi, b_lo, b_hi, errors = children
    pair = (a_lo < a_hi) & (b_lo < b_hi) & ((a_lo != b_lo) | (a_hi - a_lo > 1))
    return children[:, pair & (errors <= max_bits)]


def _stars(prints: np.ndarray, keys: np.ndarray, lead: int, max_bits: int) -> pd.DataFrame:
    """Links from each fingerprint of a share to the first of its group there; ``keys`` are their reordered bits."""
    by_key = np.argsort(keys)
    label = np.arange(len(keys))
    for a, b in close_pairs(keys[by_key], lead, max_bits):
        while len(a):
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            open_ = low < high
            a, b = a[open_], b[open_]
            np.minimum.at(label, high[open_], low[open_])
            while (up := label[label] != label).any():
                label[up] = label[label[up]]
    linked = label != np.arange(len(keys))
    return pd.DataFrame({"a": prints[by_key][linked], "b": prints[by_key][label[linked]]})


def _arranged(bits: str, order: tuple[int, ...], width: int) -> Column:
    """The lowest four parts of ``width`` bits, in another order."""
    part = lambda p: F.shiftrightunsigned(bits, width * (3 - p)).bitwiseAND((1 << width) - 1)
    return reduce(Column.bitwiseOR, [F.shiftleft(part(p), width * (3 - place)) for place, p in enumerate(order)])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints (column ``print``) within ``max_bits`` (at most 2) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: the bit orders cover no more")
    shares = prints.count() // SHARE_SIZE + 1
    halves = [F.struct(F.lit(n).alias("order"), _arranged("print", o, 16).alias("key")) for n, o in enumerate(_ORDERS)]
    dealt = prints.select("print", F.inline(F.array(*halves))).withColumn("half", F.shiftrightunsigned("key", 32))
    crowded = dealt.groupBy("order", "half").count().where(F.col("count") > SHARE_SIZE).select("order", "half")
    crowded = broadcast_if_small(crowded)

    upper = F.col("key").bitwiseAND(-1 << 32)
    finer = [
        F.struct(F.lit(n).alias("suborder"), upper.bitwiseOR(_arranged("key", o, 8)).alias("key"), F.lit(48).alias("lead"))
        for n, o in enumerate(_ORDERS)
    ]
    by_half = dealt.join(crowded, ["order", "half"], "left_anti").select(
        "print", "order", F.lit(0).alias("suborder"), "key", F.lit(32).alias("lead")
    )
    by_more = dealt.join(crowded, ["order", "half"], "left_semi").select("print", "order", F.inline(F.array(*finer)))
    leading = F.when(F.col("lead") == 32, F.shiftrightunsigned("key", 32)).otherwise(F.shiftrightunsigned("key", 16))
    shared = by_half.union(by_more).withColumn("share", F.pmod(F.xxhash64(leading), F.lit(shares)))

    def join_share(key: tuple, share: pd.DataFrame) -> pd.DataFrame:
        return _stars(share["print"].to_numpy(), share["key"].to_numpy().astype(np.uint64), int(key[0]), max_bits)

    return shared.groupBy("lead", "order", "suborder", "share").applyInPandas(join_share, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per row of ``docs``.

    ``component_id`` is the smallest document id reachable over links of at
    most ``max_bits`` differing bits, the document's own included. A null text
    counts as empty; texts without words share fingerprint zero and are linked
    like any others. Repeated rows each get their row. A null ``doc_id`` is
    kept and is never a component id unless its whole group has none. Other
    columns of ``docs`` are not read.
    """
    printed = fingerprints(docs, doc_id, text, shingle_words).checkpoint()
    folded = printed.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(folded.select("print"), max_bits))
    member = folded.join(groups, F.col("print") == F.col("node")).select("print", "component", "first_id")
    lowest = member.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = member.join(lowest, "component").select("print", "group_id")
    ids = folded.join(linked, "print", "left").select("print", F.coalesce("group_id", "first_id").alias("component_id"))
    return printed.join(ids.checkpoint(), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
