"""Passages that repeat across documents, found by doubling the length of their windows.

A window is a run of ``words`` consecutive words of one text. It repeats when
its word sequence also stands in another text. Most windows don't, and short
pieces of them already show it. So the search starts with pieces of about
``start_words`` words: each window is looked up by the one of its pieces that
has the smallest hash, which is the same piece wherever the window stands and
serves a whole run of neighbouring windows. Windows whose piece repeats are
looked up by pieces of twice that length, and so on until the pieces are the
windows themselves or no candidate is left. Longer windows are not looked up,
as the windows inside them already cover their words.

Texts don't move while the list of candidates is small enough to be sent to
every executor. Copies of a text are searched once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.blocks import byte_blocks
from terrace.llm.sizes import broadcast_if_small
from terrace.plans.workspace import staged
from terrace.sources.tables import read_table

WINDOW_WORDS = 50
START_WORDS = 25

# Rows without an id count as later than all others.
_LAST = (1 << 63) - 1
# Windows are hashed for so many words at a time.
WORD_BLOCK = 1 << 20
_MULTIPLIERS = np.array([[0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], [0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD]], np.uint64)
_TEXT = ["k", "l", "at"]
_RUNS = "k long, l long, at long, start int, size int, hash long, proof long"


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _rolling(values: np.ndarray, n: int, join: Callable) -> np.ndarray:
    """``join`` over every ``n`` consecutive values, in steps that double the length and overlap at the last."""
    size = 1
    while 2 * size <= n:
        values = join(values[:-size], values[size:])
        size *= 2
    return join(values[: len(values) - n + size], values[n - size :]) if n > size else values


def _joined_by(seed: int) -> Callable:
    first, second = _MULTIPLIERS[seed]

    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = a * first ^ b
        both ^= both >> np.uint64(29)
        return both * second

    return join


def window_runs(hashes: np.ndarray, open_: np.ndarray | None, words: int, length: int) -> Iterator[np.ndarray]:
    """``start, size, hash, proof`` (one row each) of runs of windows that are looked up by the same piece.

    ``open_`` holds the ranges of windows still searched, as ``from, to, from, to, ...``; None means all.
    """
    for low in range(0, len(hashes) - words + 1, WORD_BLOCK):
        block = hashes[low : low + WORD_BLOCK + words - 1]
        of_pieces = _rolling(block, length, _joined_by(0))
        lookup = _rolling(of_pieces, words - length + 1, np.minimum)
        alive = np.ones(len(lookup), bool)
        if open_ is not None:
            steps = np.zeros(len(lookup) + 1, np.int64)
            np.add.at(steps, np.clip(open_[0::2] - low, 0, len(lookup)), 1)
            np.add.at(steps, np.clip(open_[1::2] - low, 0, len(lookup)), -1)
            alive = np.cumsum(steps[:-1]) > 0
        changes = np.r_[True, (lookup[1:] != lookup[:-1]) | (alive[1:] != alive[:-1])]
        first = np.flatnonzero(changes)
        size = np.diff(np.r_[first, len(lookup)])
        # The lengths before the last only rule windows out, so one hash will do.
        proof = _rolling(block, length, _joined_by(1)) if length == words else np.zeros_like(lookup)
        kept = alive[first]
        first, size = first[kept], size[kept]
        yield np.stack([first + low, size, lookup[first].view(np.int64), proof[first].view(np.int64)])


def _search(words: int, length: int) -> Callable:
    """A function for ``mapInArrow`` that turns texts into rows of runs."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in _TEXT]
            ranges = batch.column("ranges") if "ranges" in batch.schema.names else None
            held, of, rows = [], [], 0
            for i, text in enumerate(batch.column("text")):
                blocks = [_word_hashes(piece) for piece in byte_blocks(text.as_py())]
                if sum(map(len, blocks)) < words:
                    continue
                open_ = None if ranges is None else ranges[i].values.to_numpy()
                for runs in window_runs(np.concatenate(blocks), open_, words, length):
                    held.append(runs)
                    of.append(np.full(runs.shape[1], i))
                    rows += runs.shape[1]
                    if rows > 200_000:
                        yield _run_batch(keys, of, held)
                        held, of, rows = [], [], 0
            if held:
                yield _run_batch(keys, of, held)

    return search


def _run_batch(keys: list[np.ndarray], of: list[np.ndarray], held: list[np.ndarray]) -> pa.RecordBatch:
    of, (start, size, hashes, proof) = np.concatenate(of), np.concatenate(held, axis=1)
    columns = [k[of] for k in keys] + [start.astype(np.int32), size.astype(np.int32), hashes, proof]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _RUNS.split(", ")])


def _ranges(starts: pd.Series, sizes: pd.Series) -> pd.Series:
    """Runs as the fewest ranges ``from, to, from, to, ...`` that hold the same windows."""

    def merge(start: np.ndarray, size: np.ndarray) -> np.ndarray:
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate((start + size)[order])
        apart = np.flatnonzero(start[1:] > end[:-1])
        return np.stack([start[np.r_[0, apart + 1]], end[np.r_[apart, len(end) - 1]]], axis=1).ravel()

    return pd.Series([merge(a, b) for a, b in zip(starts, sizes)])


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, text`` with the text's 128-bit hash ``k, l`` and the id's place ``at``."""
    known = F.coalesce(F.col(text), F.lit("")).alias("text")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), known)
    return docs.select(
        "doc_id",
        "text",
        F.xxhash64(F.lit(0), "text").alias("k"),
        F.xxhash64(F.lit(1), "text").alias("l"),
        F.coalesce("doc_id", F.lit(_LAST)).alias("at"),
    )


def _grouped(runs: DataFrame) -> DataFrame:
    """Runs as ranges of windows per text."""
    lists = runs.groupBy(*_TEXT).agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    merged = F.pandas_udf(_ranges, "array<int>")
    return lists.select(*_TEXT, merged("runs.start", "runs.size").alias("ranges"))


def repeated_windows(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WINDOW_WORDS, start_words: int = START_WORDS
) -> DataFrame:
    """``k, l, at, ranges``: for texts (by their hash ``k, l``), which windows also start in a document with a smaller id.

    ``at`` is the smallest id that holds the text. ``ranges`` lists word
    positions as ``from, to, from, to, ...``; it is null for a text whose only
    earlier holders are its own copies.
    """
    texts = _keyed(docs, doc_id, text).drop("doc_id")
    lengths = [words]
    while lengths[0] > start_words:
        lengths.insert(0, -(-lengths[0] // 2))
    search, copies = texts, None
    for length in lengths:
        ranges = [c for c in search.columns if c == "ranges"]
        found = search.select(*_TEXT, F.col("text").cast("binary").alias("text"), *ranges)
        runs = staged(found.mapInArrow(_search(words, length), _RUNS), "window-runs")
        if copies is None:  # a text long enough for a window has at least one run
            held = runs.groupBy("k", "l").agg(F.min("at").alias("at"), F.max("at").alias("to")).checkpoint()
            copies = held.where("at < to").select(*_TEXT)
        known = runs.groupBy("hash", "proof").agg(
            F.min("at").alias("first"), F.min("k").alias("low"), F.max("k").alias("high")
        )
        known = known.where("low < high").select("hash", "proof", "first").checkpoint()
        repeated = runs.join(known, ["hash", "proof"])
        if length == lengths[0]:  # of copies, the first one goes on
            repeated = repeated.groupBy("k", "l", "start", "size", "first").agg(F.min("at").alias("at"))
        if length == words:
            repeated = repeated.where("at > first")
        candidates = _grouped(repeated).checkpoint()
        if candidates.isEmpty():
            break
        search = texts.join(broadcast_if_small(candidates), _TEXT)
    return copies.join(candidates, _TEXT, "full")


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WINDOW_WORDS, start_words: int = START_WORDS
) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: one row per row of ``docs``, without the passages that earlier documents hold.

    A word is removed if a window that covers it also starts in a document
    with a smaller id. ``text`` holds the words that are left, joined by one
    space. Words stand between ASCII blanks and are compared as they are. A
    null text has no words. Rows that share an id don't count against each
    other; rows without an id come after all others. Repeated rows each get
    their row, an empty table gives none, and other columns are not read.
    """
    gone = repeated_windows(docs, doc_id, text, words, start_words).withColumnRenamed("at", "first")
    rows = _keyed(docs, doc_id, text).join(broadcast_if_small(gone), ["k", "l"], "left")

    @F.pandas_udf("n_words long, n_removed long, text string")
    def rest(texts: pd.Series, copy: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for value, whole, gone in zip(texts, copy, ranges):
            held = value.split()
            if whole:
                out.append((len(held), len(held), b""))
                continue
            kept, end = [], 0
            for low, high in zip(gone[0::2], gone[1::2]) if gone is not None else ():
                kept += held[end:low]
                end = max(end, high - 1 + words)
            kept += held[end:]
            out.append((len(held), len(held) - len(kept), b" ".join(kept)))
        table = pd.DataFrame(out, columns=["n_words", "n_removed", "text"])
        return table.assign(text=[t.decode() for t in table["text"]])

    left = rest(F.col("text").cast("binary"), F.coalesce(F.col("at") > F.col("first"), F.lit(False)), "ranges")
    return rows.select("doc_id", left.alias("left")).select("doc_id", "left.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without passages of 50 words or more that an earlier document holds; texts by their digest."""
    left = without_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
