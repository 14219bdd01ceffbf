"""Language of a text, by a convolutional network over its bytes.

A text is cut into windows of fixed length. Filters two, three and four bytes
wide slide over a window; each keeps its strongest response (max pooling), and
a softmax layer turns the responses into language probabilities. A text's
probabilities are those of its windows, averaged by their bytes.

The network is small enough to fit in numpy on a bounded sample. As its input
is one of 256 byte values, a filter is a table of weights per byte and place;
for prediction the tables of neighbouring places are added up beforehand, so
that all filters together take two look-ups of a byte pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.sizes import broadcast_if_small
from terrace.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16

# The classifier is fitted on at most this many labelled texts of each language.
TRAIN_TEXTS = 500
UNKNOWN = "und"
# A document is rejected when no language reaches this probability.
MIN_SCORE = 0.5

_EPOCHS, _BATCH, _RATE = 5, 64, 0.01
# Places of a filter in a window, the same for every width.
_REACH = WINDOW - max(WIDTHS) + 1
_AT_ONCE = 16


def windows_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's windows, in lower case and padded with zeros, and the bytes that each holds."""
    held = np.frombuffer(text.lower(), np.uint8)
    n = -(-len(held) // WINDOW)
    padded = np.zeros(n * WINDOW, np.uint8)
    padded[: len(held)] = held
    sizes = np.full(n, WINDOW)
    sizes[-1:] = len(held) - (n - 1) * WINDOW
    return padded.reshape(n, WINDOW), sizes


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class ByteNetwork:
    """Filters (a weight per place, byte value and filter for each width) and a softmax layer."""

    def __init__(self, labels: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(labels))).astype(np.float32)

    def fit(self, windows: np.ndarray, target: np.ndarray, seed: int = 0) -> ByteNetwork:
        """Adam on the cross-entropy; only each filter's strongest place gets a gradient."""
        rng = np.random.default_rng(seed)
        params = [*self.filters, self.dense]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step = 0
        for _ in range(_EPOCHS):
            order = rng.permutation(len(windows))
            for rows in np.array_split(order, -(-len(order) // _BATCH)):
                x, y = windows[rows], target[rows]
                peaks, places = [], []
                for f in self.filters:
                    response = sum(f[i][x[:, i : i + _REACH]] for i in range(len(f)))
                    places.append(response.argmax(axis=1))
                    peaks.append(response.max(axis=1))
                pooled = np.concatenate([np.maximum(np.concatenate(peaks, 1), 0), np.ones((len(x), 1), np.float32)], 1)
                error = _softmax(pooled @ self.dense)
                error[np.arange(len(x)), y] -= 1
                error /= len(x)
                back = (error @ self.dense.T)[:, :-1] * (pooled[:, :-1] > 0)
                grads = []
                for k, f in enumerate(self.filters):
                    grad, part = np.zeros_like(f), back[:, k * FILTERS : (k + 1) * FILTERS]
                    for i in range(len(f)):
                        seen = np.take_along_axis(x, places[k] + i, axis=1)
                        np.add.at(grad[i], (seen, np.arange(FILTERS)), part)
                    grads.append(grad)
                grads.append(pooled.T @ error)
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= _RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """All filters' weights for the byte pair at a filter's start and for the pair after it."""
        _, three, four = self.filters
        start = [(f[0][:, None] + f[1]).reshape(-1, FILTERS) for f in self.filters]
        after = [np.zeros_like(start[0]), np.repeat(three[2], 256, axis=0), (four[2][:, None] + four[3]).reshape(-1, FILTERS)]
        return np.concatenate(start, 1), np.concatenate(after, 1)

    def predict(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Language probabilities of each window."""
        out = []
        for start in range(0, len(windows), _AT_ONCE):
            x = windows[start : start + _AT_ONCE].astype(np.intp)
            pairs = x[:, :-1] << 8 | x[:, 1:]
            response = tables[0].take(pairs[:, :-2], axis=0)
            response += tables[1].take(pairs[:, 2:], axis=0)
            while response.shape[1] > 1:
                half = (response.shape[1] + 1) // 2
                response = np.maximum(response[:, :half], response[:, -half:])
            out.append(_softmax(np.maximum(response[:, 0], 0) @ self.dense[:-1] + self.dense[-1]))
        return np.concatenate(out) if out else np.zeros((0, len(self.labels)))


def fit_languages(labelled: DataFrame, doc_id: str, text: str, lang: str, train_texts: int = TRAIN_TEXTS) -> ByteNetwork | None:
    """Fit on at most ``train_texts`` texts per language, chosen by a hash of their id; None without labelled texts.

    The choice reads ids and labels only; texts are then read for the chosen
    ids. Of rows that share an id and a language, one is used. Up to four
    windows of a text are used, spread over its length.
    """
    named = labelled.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    known = named.where("doc_id IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    # Only ids whose hash is low enough, for the size of their language, can be among the first.
    sizes = known.groupBy("lang").agg((4.0 * train_texts / F.approx_count_distinct("doc_id")).alias("share"))
    draw = F.xxhash64("doc_id")
    low = known.join(broadcast_if_small(sizes), "lang").where(draw.cast("double") <= -(2.0**63) + F.col("share") * 2.0**64)
    order = Window.partitionBy("lang").orderBy(draw, "doc_id")
    chosen = low.select("doc_id", "lang").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= train_texts).drop("n")
    n = F.length("text")
    spread = [F.substring("text", (F.greatest(n - WINDOW, F.lit(0)) * i / 3 + 1).cast("int"), F.lit(WINDOW)) for i in range(4)]
    pieces = F.array_distinct(F.array(*spread))
    rows = named.where("text IS NOT NULL").join(broadcast_if_small(chosen), ["doc_id", "lang"], "left_semi")
    rows = rows.groupBy("doc_id", "lang").agg(F.min("text").alias("text"))
    rows = rows.select("lang", F.explode(pieces).alias("piece")).where("piece != ''").orderBy("lang", "piece").collect()
    if not rows:
        return None
    labels = sorted({r["lang"] for r in rows})
    windows = np.concatenate([windows_of(r["piece"].encode())[0][:1] for r in rows])
    return ByteNetwork(labels).fit(windows, np.array([labels.index(r["lang"]) for r in rows]))


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> Column:
    """A column ``struct<lang_pred, score>`` for the texts of ``docs``."""
    if network is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = shared.value.pair_tables()
        for texts in batches:
            best = []
            for t in texts:
                windows, sizes = windows_of(t or b" ")
                mean = np.average(shared.value.predict(windows, tables), axis=0, weights=sizes)
                best.append((shared.value.labels[int(mean.argmax())], min(float(mean.max()), 1.0)))
            yield pd.DataFrame(best, columns=["lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    guess = predict(F.col(text).cast("binary"))
    return F.struct(
        F.when(lettered, guess["lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(lettered, guess["score"]).otherwise(0.0).alias("score"),
    )


def is_held_out(doc_id: str) -> Column:
    """Whether a document is in the quarter of ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: one row per row of ``docs``.

    The network learns from labelled texts outside the held-out quarter. A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    when nothing is labelled. Rows with a null id are predicted but never
    learned from.
    """
    network = fit_languages(docs.where(~is_held_out(doc_id)), doc_id, text, lang)
    found = docs.select(
        F.col(doc_id).alias("doc_id"),
        is_held_out(doc_id).alias("held_out"),
        predict_languages(docs, network, text).alias("found"),
    )
    return found.select("doc_id", "held_out", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the ``documents`` table."""
    return identify_languages(read_table(spark, folder, "documents"))
