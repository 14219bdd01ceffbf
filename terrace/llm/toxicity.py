"""Toxicity of texts in several categories, by a chain of linear models.

The categories are predicted one after the other. Each model sees which words
and word stems a text holds and the probabilities that the earlier models gave, so a later
category can lean on an earlier one. For training, these probabilities are
out-of-fold: each comes from a model that has not seen the text, as they will
for new texts. Otherwise later models would trust the earlier ones too much.

The models are logistic regressions, fitted in numpy on a bounded sample of
labelled texts and applied to all texts in Spark.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.blocks import text_blocks
from terrace.sources.tables import read_table

# At most this many labelled texts are learned from, chosen by a hash of their id.
TRAIN_TEXTS = 10_000
# A word has a weight in a category only if it is in at least so many of them, and if its share of the
# category's texts differs from its share of the others by so many standard errors.
MIN_TEXTS = 5
MIN_DIFFERENCE = 4.0
STEM_LETTERS = (5, 6, 7)
FOLDS = 3
THRESHOLD = 0.5

_STEPS, _RATE, _DECAY = 150, 0.1, 3e-4
_WORD = re.compile(r"[^\W\d_]+")


def _text_features(text: str | None) -> set[str]:
    """The words, and the beginnings of longer ones, so that inflected and compound forms count too."""
    words = {w for _, piece in text_blocks(text) for w in _WORD.findall(piece.lower())}
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEM_LETTERS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Texts:
    """Which words each text holds, as flat arrays of (text, word), and dense features beside them."""

    def __init__(self, row: np.ndarray, word: np.ndarray, n_words: int, dense: np.ndarray):
        self.row, self.word, self.n_words, self.dense = row, word, n_words, dense

    def logits(self, weights: np.ndarray, beside: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.word], len(self.dense)) + self.dense @ beside

    def fit(self, label: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logistic regression on the texts ``used``, by Adam with decaying weights."""
        params = [np.zeros(self.n_words), np.zeros(self.dense.shape[1])]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, _STEPS + 1):
            error = np.where(used, _sigmoid(self.logits(*params)) - label, 0) / max(used.sum(), 1)
            grads = [np.bincount(self.word, error[self.row], self.n_words) + _DECAY * params[0], self.dense.T @ error]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= _RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return params[0], params[1]


class ToxicityChain:
    """Feature weights per category, and weights for a constant and the earlier categories' probabilities.

    ``tells`` says which of the ``features`` count in which category; ``row``
    and ``word`` list the features that each text holds, by their numbers.
    """

    def __init__(self, features: list[str], tells: np.ndarray, row: np.ndarray, word: np.ndarray, labels: np.ndarray):
        self.word = {w: i for i, w in enumerate(features)}
        fold = np.arange(len(labels)) % FOLDS
        dense, models = np.ones((len(labels), 1)), []
        for label, telling in zip(labels.T, tells.T):
            counts = telling[word]
            seen = _Texts(row[counts], word[counts], len(features), dense)
            models.append(seen.fit(label, np.ones(len(labels), bool)))
            unseen = np.zeros(len(labels))
            for f in range(FOLDS if len(models) < labels.shape[1] else 0):
                unseen[fold == f] = _sigmoid(seen.logits(*seen.fit(label, fold != f)))[fold == f]
            dense = np.column_stack([dense, unseen])
        # A last row of zeros serves words without a weight.
        self.weights = np.vstack([np.column_stack([w for w, _ in models]), np.zeros(len(models))])
        self.beside = [b for _, b in models]

    def predict(self, text: str | None) -> list[float]:
        words = _text_features(text)
        sums = self.weights[np.fromiter(map(self.word.get, words, repeat(-1)), np.int64, len(words))].sum(0)
        seen = [1.0]
        for own, beside in zip(sums, self.beside):
            seen.append(float(_sigmoid(own + np.dot(beside, seen))))
        return seen[1:]


def fit_toxicity(texts: DataFrame, categories: list[str]) -> ToxicityChain | None:
    """Fit on a bounded table ``labelled_id, body`` with a 0/1 column per category; None if it is empty.

    Spark picks the telling features; only which text holds which of them is
    collected, as numbers.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(r"\p{L}+"), F.lit(0)))
    stems = [
        F.transform(F.filter("words", lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
        for n in STEM_LETTERS
    ]
    held = texts.select("labelled_id", *categories, words.alias("words")).select(
        "labelled_id", *categories, F.array_distinct(F.concat("words", *stems)).alias("features")
    ).checkpoint()
    known = held.select("labelled_id", *categories).orderBy(F.xxhash64("labelled_id"), "labelled_id").toPandas()
    if known.empty:
        return None
    known = known.drop_duplicates("labelled_id", ignore_index=True)
    total = len(known)

    def tells(category: str) -> Column:
        """Whether a feature is clearly more, or less, common in the category's texts than in the others."""
        inside = int(known[category].sum())
        if not 0 < inside < total:
            return F.lit(False)
        difference = F.col(category) / inside - (F.col("n") - F.col(category)) / (total - inside)
        share = F.col("n") / total
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(1 / total)) * (1 / inside + 1 / (total - inside)))
        return F.abs(difference) >= MIN_DIFFERENCE * error

    each = held.select("labelled_id", *categories, F.explode("features").alias("feature"))
    counts = each.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories])
    told = counts.where(F.col("n") >= MIN_TEXTS).select("feature", *[tells(c).alias(c) for c in categories])
    told = told.where(" OR ".join(f"`{c}`" for c in categories)).withColumn("code", F.xxhash64("feature")).checkpoint()
    features = told.orderBy("code").toPandas()
    pairs = each.select("labelled_id", "feature").join(F.broadcast(told.select("feature", "code")), "feature")
    pairs = pairs.select("labelled_id", "code").toArrow()
    return ToxicityChain(
        features["feature"].tolist(),
        features[categories].to_numpy(bool).reshape(-1, len(categories)),
        pd.Index(known["labelled_id"]).get_indexer(pairs["labelled_id"].to_numpy()),
        np.searchsorted(features["code"].to_numpy(np.int64), pairs["code"].to_numpy()),
        known[categories].to_numpy(float),
    )


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    categories: list[str],
    doc_id: str = "doc_id",
    text: str = "text",
    train_texts: int = TRAIN_TEXTS,
) -> DataFrame:
    """``doc_id`` and a probability for each of ``categories``, one row per row of ``docs``.

    ``labelled`` has ``doc_id`` and a 0/1 column per category, in the order of
    the chain; rows with a null are not learned from. Of rows that share an id,
    one text and one set of labels is learned from. A null text counts as
    empty. Without any labelled text every probability is 0.
    """
    chosen = labelled.dropna(subset=[doc_id, *categories]).select(F.col(doc_id).alias("labelled_id"), *categories)
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(train_texts)
    texts = docs.select(F.col(doc_id).alias("labelled_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    known = texts.join(F.broadcast(chosen), "labelled_id").groupBy("labelled_id")
    chain = fit_toxicity(known.agg(F.min("body").alias("body"), *[F.min(c).alias(c) for c in categories]), categories)
    if chain is None:
        return docs.select(F.col(doc_id).alias("doc_id"), *[F.lit(0.0).alias(c) for c in categories])
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.predict(t) for t in texts])

    scores = F.pandas_udf(predict, "array<double>")(text)
    scored = docs.select(F.col(doc_id).alias("doc_id"), scores.alias("scores"))
    return scored.select("doc_id", *[F.col("scores")[i].alias(c) for i, c in enumerate(categories)])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, low_quality, toxic, is_toxic`` for the ``documents`` table, learned from ``labels``."""
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = score_toxicity(read_table(spark, folder, "documents"), labels, ["low_quality", "toxic"])
    return scored.select("*", (F.col("toxic") >= THRESHOLD).alias("is_toxic"))
