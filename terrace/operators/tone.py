"""Tone of a post (praise, criticism, neutral), learned from labelled templates.

Training posts are synthesized from the producer's templates, each labelled
with its template's tone. Team names and hashtags are masked out before
featurizing, so the model learns from the wording alone and swapping the team
cannot change a prediction. Features are hashed counts of unigrams and
bigrams; the model is multinomial naive Bayes, which fits in one aggregation
pass over the training posts. Fitting and scoring are Spark ML stages:
distributed, JVM-side, no per-row Python.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.functions.tags import ANY_HASHTAG, Vocabulary

HASH_FEATURES = 1 << 15

# The labels, in the order of their class index.
TONES = ("praise", "criticism", "neutral")


def masked_text(text: Column | str, vocab: Vocabulary) -> Column:
    """Text with every hashtag and every team display name replaced by a space."""
    c = F.col(text) if isinstance(text, str) else text
    no_tags = F.regexp_replace(c, ANY_HASHTAG, " ")
    if not vocab.teams:
        return no_tags
    names = "|".join(re.escape(n) for n in sorted(set(vocab.teams), key=lambda n: (-len(n), n)))
    return F.regexp_replace(no_tags, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{names})(?![\p{{L}}\p{{N}}])", " ")


def tone_model_stages() -> Pipeline:
    """Tokenize masked text, hash unigrams and bigrams, fit a multinomial naive Bayes model."""
    tokens = RegexTokenizer(inputCol="_masked", outputCol="_tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="_tokens", outputCol="_bigrams")
    tf1 = HashingTF(inputCol="_tokens", outputCol="_tf1", numFeatures=HASH_FEATURES)
    tf2 = HashingTF(inputCol="_bigrams", outputCol="_tf2", numFeatures=HASH_FEATURES)
    both = VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_features")
    model = NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[tokens, bigrams, tf1, tf2, both, model])


def fit_tone_model(labelled: DataFrame, vocab: Vocabulary, text: str = "text") -> PipelineModel:
    """Fit on posts with a ``tone`` label."""
    index = F.array_position(F.array(*[F.lit(t) for t in TONES]), F.col("tone")) - 1
    train = labelled.select(masked_text(text, vocab).alias("_masked"), index.cast("double").alias("_label"))
    train = train.where(F.col("_label") >= 0).persist()
    try:
        return tone_model_stages().fit(train)
    finally:
        train.unpersist()


def predict_tone(model: PipelineModel, posts: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``tone``: the predicted label of every post."""
    scored = model.transform(posts.withColumn("_masked", masked_text(text, vocab)))
    tone = F.element_at(F.array(*[F.lit(t) for t in TONES]), F.col("prediction").cast("int") + 1)
    return scored.select(*posts.columns, tone.alias("tone"))
