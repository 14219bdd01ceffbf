"""Themes of a corpus: groups of words that tend to stand in the same passages.

The themes are a latent Dirichlet allocation over short passages instead of
whole files, so a file of any length is read by many tasks and a long file may
move from theme to theme. Words in more than half of all passages ("the") and
words in a single one tell no themes apart and are left out.

The model is fitted by expectation maximisation. Every pass reads the passages
once, where they lie, and only the weight of each word in each theme is summed
over the tasks: a pass takes time in proportion to the passages and shuffles an
amount that doesn't grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions import text as T
from terrace.operators.ranking import attach_row

PASSAGE_LINES = 20
# The most frequent telling words; the model on the driver holds one number per word and theme.
MAX_WORDS = 1 << 16
SHARES = "file_name string, topic int, share double, words array<string>"
# Added to every weight, so that no word or theme is ever ruled out. So little leaves the shares to the words.
PRIOR = 0.1
# How often a passage's shares are worked out anew from the themes of its words: in a pass, where few
# rounds keep a passage from settling on a theme too early, and at the end.
ROUNDS_IN_PASS, ROUNDS_AT_END = 2, 20


def passages(lines: DataFrame) -> DataFrame:
    """``file_name, passage, terms`` of every run of 20 lines that holds a term."""
    passage = F.floor((F.col("line_no") - 1) / PASSAGE_LINES).alias("passage")
    terms = lines.select("file_name", passage, T.term_array("value").alias("_terms")).where(F.size("_terms") > 0)
    return terms.groupBy("file_name", "passage").agg(F.flatten(F.collect_list("_terms")).alias("terms"))


def telling_words(texts: DataFrame) -> list[str]:
    """The words in at least two passages and at most half of them, most frequent first."""
    held = texts.select(F.explode(F.array_distinct("terms")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    telling = attach_row(held, texts.agg(F.count(F.lit(1)).alias("_all"))).where("n >= 2 AND 2 * n <= _all")
    return [r["word"] for r in telling.orderBy(F.col("n").desc(), "word").limit(MAX_WORDS).collect()]


def _weighed(batches: Iterator[pa.RecordBatch], themes: np.ndarray, rounds: int) -> Iterator[tuple]:
    """Per passage: its words (each once), their weights in the themes, and the passage's own weights."""
    for batch in batches:
        words, counts = (batch.column(name).flatten().to_numpy() for name in ("words", "counts"))
        ends = np.cumsum(batch.column("words").value_lengths().to_numpy())
        for first, end in zip([0, *ends], ends):
            likely, after = themes[words[first:end]], np.ones(themes.shape[1])
            for _ in range(rounds):
                before = after
                scale = counts[first:end] / (likely @ before)
                after = before * (scale @ likely) + PRIOR
            yield words[first:end], likely * scale[:, None] * before, after


def fit_themes(counts: DataFrame, words: int, topics: int, passes: int, seed: int) -> np.ndarray:
    """How likely each word is in each theme, a row per word, from ``words, counts`` of every passage."""
    columns = [f"t{i}" for i in range(topics)]
    # Themes start nearly alike: words then part by the passages they share, not by the draw.
    weights = 1 + np.random.default_rng(seed).random((words, topics))
    for _ in range(passes):
        themes = (weights + PRIOR) / (weights + PRIOR).sum(axis=0)

        def word_weights(batches: Iterator[pa.RecordBatch], themes: np.ndarray = themes) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(themes)
            for found, parts, _ in _weighed(batches, themes, ROUNDS_IN_PASS):
                total[found] += parts
            seen = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[seen].T)], ["word", *columns])

        schema = ", ".join(["word long", *[f"{c} double" for c in columns]])
        summed = counts.mapInArrow(word_weights, schema).groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        weights = np.zeros_like(themes)
        weights[summed["word"].to_numpy()] = np.column_stack([summed[c].to_numpy() for c in columns])
    return (weights + PRIOR) / (weights + PRIOR).sum(axis=0)


def topic_shares(lines: DataFrame, topics: int = 10, passes: int = 30, seed: int = 1, shown: int = 10) -> DataFrame:
    """How much of each file belongs to each theme: ``file_name, topic, share, words``.

    ``lines`` has ``file_name, line_no, value``. Topics are numbered from 1 and
    described by their ``shown`` strongest words. The shares of a file add up to
    1; a file without telling words has no rows.
    """
    texts = passages(lines).checkpoint()
    words = telling_words(texts)
    if not words:
        return lines.sparkSession.createDataFrame([], SHARES)
    counter = CountVectorizerModel.from_vocabulary(words, inputCol="terms", outputCol="features")
    features = counter.transform(texts).select("file_name", F.unwrap_udt("features").alias("f"))
    counts = features.select("file_name", F.col("f.indices").alias("words"), F.col("f.values").alias("counts"))
    # Each task sums up the weights of all words, so there are no more tasks than run at once.
    tasks = lines.sparkSession.sparkContext.defaultParallelism
    counts = counts.where(F.size("words") > 0).repartition(tasks).checkpoint()
    themes = fit_themes(counts, len(words), topics, passes, seed)

    def passage_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [found for *_, found in _weighed([batch], themes, ROUNDS_AT_END)]
            shares = pa.array([w / w.sum() for w in weights], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("file_name"), batch.column("counts"), shares], ["file_name", "counts", "shares"])

    weighed = counts.mapInArrow(passage_shares, "file_name string, counts array<double>, shares array<double>")
    size = F.aggregate("counts", F.lit(0.0), lambda total, n: total + n)
    shares = weighed.select("file_name", size.alias("size"), F.posexplode("shares"))
    share = (F.sum(F.col("col") * F.col("size")) / F.sum("size")).alias("share")
    by_file = shares.groupBy("file_name", F.col("pos").alias("topic")).agg(share)
    names = [[words[i] for i in np.argsort(-theme, kind="stable")[:shown]] for theme in themes.T]
    described = F.element_at(F.array(*[F.array(*map(F.lit, n)) for n in names]), F.col("topic") + 1)
    return by_file.select("file_name", (F.col("topic") + 1).alias("topic"), "share", described.alias("words"))
