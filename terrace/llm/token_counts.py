"""Token counts under a unigram tokenizer, without making the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces whose scores add up
to the most. An Aho-Corasick automaton lists all pieces that end at each
character, and dynamic programming carries the best score and the number of
pieces up to there. No piece or path is stored.

Ties follow the tokenizer: among equal scores, the cut with the longest last
piece wins. A character that is no piece costs the lowest score minus 10 and
counts one token, or one per UTF-8 byte if the vocabulary has byte pieces.

No piece reaches over the start of a word, so words are counted on their own,
and the counts of common words are remembered.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.blocks import text_blocks
from terrace.sources.tables import read_table

SPACE = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
_UNKNOWN_PENALTY = 10.0
_REMEMBERED = 1 << 18
_REMEMBERED_CHARS = 64


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, without control pieces.

    A unigram model has log-probabilities. A byte-pair model has the ranks of
    its merges instead; these are turned into log-probabilities by Zipf's law,
    rounded to 1/1024 so that sums are exact in any order.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    scores = [model.get_score(i) for i in ids]
    if min(scores) < -1000:
        scores = [round(-math.log(2 - s) * 1024) / 1024 for s in scores]
    return [(model.id_to_piece(i), s) for i, s in zip(ids, scores)]


class TokenCounter:
    """Counts tokens for one vocabulary of ``(piece, score)``."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        byte = re.compile(r"<0x[0-9A-F]{2}>")
        self.by_bytes = any(byte.fullmatch(p) for p, _ in vocabulary)
        pieces = [(p, s) for p, s in vocabulary if p and not byte.fullmatch(p)]
        self.unknown = min((s for _, s in vocabulary), default=0.0) - _UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        if pieces:
            self.pieces.make_automaton()
        # Word starts and line ends are borders unless some piece reaches over them.
        over = any(SPACE in p.lstrip(SPACE) or "\n" in p for p, _ in pieces)
        self.unit = re.compile(r"(?s).+" if over else rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        self.longest = max((len(p) for p, _ in pieces), default=1)
        self.remembered = lru_cache(_REMEMBERED)(self._count_unit)

    def count_unit(self, unit: str) -> int:
        """Tokens of a unit; only short ones are remembered, as a unit may be a whole text."""
        return self.remembered(unit) if len(unit) <= _REMEMBERED_CHARS else self._count_unit(unit)

    def _count_unit(self, unit: str) -> int:
        # A piece reaches back no further than its length, so the places are kept in a ring.
        ring = min(self.longest, len(unit)) + 1
        best, count, fused = [-math.inf] * ring, [0] * ring, [False] * ring
        best[0], at = 0.0, 0

        def next_place(at: int, known: bool) -> int:
            """The next place; it is reached by an unknown character if none is ``known`` and no piece does better."""
            here, there = at % ring, (at + 1) % ring
            if not known and best[here] + self.unknown > best[there]:
                best[there] = best[here] + self.unknown
                own = len(unit[at].encode()) if self.by_bytes else int(not fused[here])
                count[there], fused[there] = count[here] + own, True
            best[(at + 2) % ring] = -math.inf
            return at + 1

        single = -1
        for end, (length, score) in self.pieces.iter(unit) if len(self.pieces) else ():
            while at < end:
                at = next_place(at, single == at)
            start, reached = (end + 1 - length) % ring, (end + 1) % ring
            if length == 1:
                single = end
            if best[start] + score > best[reached]:
                best[reached], count[reached], fused[reached] = best[start] + score, count[start] + 1, False
        while at < len(unit):
            at = next_place(at, single == at)
        return count[at % ring]

    def count(self, text: str | None) -> int:
        """Tokens of a text; its spaces become word starts, and so does its beginning. An empty text has none."""
        if not text:
            return 0
        total = 0
        for offset, piece in text_blocks(text):
            marked = (SPACE if offset == 0 else "") + piece.replace(" ", SPACE)
            total += sum(map(self.count_unit, self.unit.findall(marked)))
        return total


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens``: one row per row of ``docs``; null and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        counter = TokenCounter(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [counter.count(t) for t in batch["text"]]})

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInPandas(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table; the vocabulary file defaults to one in the folder ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, folder, "documents"), read_vocabulary(path))
