"""Benchmark items that leaked into training documents, found by BM25 retrieval.

The test items are indexed; every passage of every document is a query. An
item's score for a passage is the BM25 weight of the item's terms that the
passage holds, as a share of the item's full weight, so one threshold fits
short and long items. All items above the threshold are retrieved; block-max
WAND skips the rest without scoring them:

1. a passage whose terms' highest weights anywhere add up to less than the
   threshold is skipped;
2. else the same sum is taken per block of items, from the highest weight of
   each term in that block, and only blocks that reach the threshold are scored.

Both sums are taken for many passages at once, in vector operations.

A retrieved item is then compared with the passage word by word: its question
and its answer must both be there, in runs of at least three common words.

In scripts written without spaces, such as Chinese, Japanese and Thai, every
character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.blocks import text_blocks
from terrace.sources.tables import read_table

# Items are indexed in parts of at most this many words. Passages are twice as
# long and start every PART_WORDS words, so each part lies whole in a passage.
PART_WORDS = 64

MIN_SCORE = 0.6
MIN_QUESTION = 0.8
MIN_ANSWER = 0.5
# The last quarter of an item's words is taken as its answer.
ANSWER_SHARE = 0.25

# Characters of test items in one broadcast index; more items make more indexes.
INDEX_CHARS = 16_000_000

K1, B = 1.2, 0.75
BLOCKS = 32
# Passages whose block sums are taken at once.
_SLAB = 64
_WORD = re.compile(r"[^\W_]+")
# Thai, Lao, Burmese, Khmer, kana and Han characters.
_UNSPACED = (
    "\u0e01-\u0e4e\u0e81-\u0ece\u1000-\u103f\u1780-\u17d3\u3005-\u3007\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD_OR_CHARACTER = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")

SCHEMA = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"


def _words(text: str) -> list[str]:
    pattern = _WORD_OR_CHARACTER if not text.isascii() and _ANY_UNSPACED.search(text) else _WORD
    return pattern.findall(text.lower())


class ItemIndex:
    """Inverted index of item parts with BM25 weights and their block maxima."""

    def __init__(self, items: list[tuple[int, str]]):
        self.parts: list[tuple[int, list[str]]] = []
        for item, text in items:
            words = _words(text or "")
            pieces = -(-len(words) // PART_WORDS)
            self.parts += [(item, words[len(words) * i // pieces : len(words) * (i + 1) // pieces]) for i in range(pieces)]
        self.term: dict[str, int] = {}
        postings = []
        for part, (_, words) in enumerate(self.parts):
            terms, counts = np.unique([self.term.setdefault(w, len(self.term)) for w in words], return_counts=True)
            postings.append(np.stack([terms, np.full_like(terms, part), counts]))
        term, part, tf = np.concatenate(postings, axis=1) if postings else np.zeros((3, 0), np.int64)
        n, n_terms = len(self.parts), len(self.term)
        length = np.array([len(w) for _, w in self.parts], float)
        df = np.bincount(term, minlength=n_terms)
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * length / max(length.mean(), 1)) if n else length
        weight = idf[term] * tf * (K1 + 1) / (tf + norm[part])
        weight /= np.bincount(part, weight, minlength=n)[part]
        by_term = np.argsort(term, kind="stable")
        self.part, self.weight = part[by_term], weight[by_term]
        self.start = np.r_[0, np.cumsum(df)]
        self.block = np.arange(n) * BLOCKS // max(n, 1)
        # The last row, of zeros, is for words that are in no item (term -1).
        self.block_max = np.zeros((n_terms + 1, BLOCKS), np.float32)
        np.maximum.at(self.block_max, (term, self.block[part]), weight)
        self.highest = self.block_max.max(axis=1)

    def search(self, passages: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
        """``passage, part, score`` for all parts that reach the threshold; a row of terms per passage, padded with -1."""
        terms = np.sort(passages, axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = -1
        hopeful = np.flatnonzero(self.highest[terms].sum(1) >= threshold)
        for slab in np.array_split(hopeful, len(hopeful) // _SLAB + 1):
            open_blocks = self.block_max[terms[slab]].sum(1) >= threshold
            for row in np.flatnonzero(open_blocks.any(axis=1)):
                held = terms[slab[row]]
                spots = np.concatenate([np.arange(self.start[t], self.start[t + 1]) for t in held[held >= 0]])
                spots = spots[open_blocks[row, self.block[self.part[spots]]]]
                scores = np.bincount(self.part[spots], self.weight[spots])
                for part in np.flatnonzero(scores >= threshold):
                    yield int(slab[row]), int(part), float(scores[part])


def _overlap(item: list[str], passage: list[str]) -> tuple[float, float, int]:
    """Shares of the question's and the answer's words that lie in common runs, and the first run's place."""
    answer = len(item) - max(1, round(len(item) * ANSWER_SHARE))
    found, first = np.zeros(len(item), bool), None
    for run in SequenceMatcher(None, item, passage, autojunk=False).get_matching_blocks():
        if run.size >= 3:
            found[run.a : run.a + run.size] = True
            first = run.b if first is None else first
    return float(found[:answer].mean()) if answer else 1.0, float(found[answer:].mean()), first or 0


def leaks_in(text: str | None, index: ItemIndex, min_score: float = MIN_SCORE) -> dict[int, tuple]:
    """Per leaked item of one text: ``first_word, score, question_overlap, answer_overlap`` of its best passage."""
    best: dict[int, tuple] = {}
    words: list[str] = []
    base = 0
    slack = min_score - 1e-5
    for offset, piece in text_blocks(text):
        words += _words(piece)
        ended = offset + len(piece) == len(text)
        # The last passage of a block waits for the next one, unless the text ends here.
        passages = -(-(len(words) if ended else max(0, len(words) - 2 * PART_WORDS)) // PART_WORDS)
        terms = np.full((passages + 1) * PART_WORDS, -1)
        known = min(len(words), len(terms))
        terms[:known] = np.fromiter(map(index.term.get, words[:known], repeat(-1)), np.int64, known)
        halves = terms.reshape(-1, PART_WORDS)
        for passage, part, score in index.search(np.hstack([halves[:-1], halves[1:]]), slack):
            start = passage * PART_WORDS
            item, own = index.parts[part]
            question, answer, at = _overlap(own, words[start : start + 2 * PART_WORDS])
            if question >= MIN_QUESTION and answer >= MIN_ANSWER:
                row = (base + start + at, min(score, 1.0), question, answer)
                best[item] = max(best.get(item, row), row, key=lambda r: (r[2] + r[3], r[1], -r[0]))
        done = passages * PART_WORDS
        words, base = words[done:], base + done
    return best


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``doc_id, item_id, first_word, score, question_overlap, answer_overlap``: one row per leaked item of a document.

    Items are collected in indexes of a fixed size, each broadcast in a pass of
    its own over the documents. An item over 64 words is checked in parts, and
    any part counts. Items of fewer than three words cannot be told from
    chance and are never reported; null texts hold nothing. Repeated documents
    each get their rows; items repeated under one id count once.
    """
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text")).dropna()
    chars = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    indexes = chars // INDEX_CHARS + 1
    sc = docs.sparkSession.sparkContext
    found = None
    for i in range(indexes):
        share = items.where(F.pmod(F.xxhash64("item_id"), F.lit(indexes)) == i).distinct()
        index = sc.broadcast(ItemIndex([tuple(r) for r in share.orderBy("item_id", "item_text").collect()]))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (d, item, *leak)
                    for d, t in zip(batch["doc_id"], batch["text"])
                    for item, leak in leaks_in(t, index.value, min_score).items()
                ]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

        part = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(search, SCHEMA)
        found = part if found is None else found.union(part)
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
