"""Tone tagging of delivered posts with a model trained on synthesized posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.synth import synthesize_posts
from terrace.operators.tone import fit_tone_model, predict_tone
from terrace.plans.generate import DEFAULT_BASE, materials
from terrace.sources.tables import read_text_table, read_vocabulary

TRAINING_SEED = 7
TRAINING_ROWS = 20_000


def train_tone_model(spark: SparkSession, folder: str, rows: int = TRAINING_ROWS, seed: int = TRAINING_SEED):
    """Fit the tone model on ``rows`` posts synthesized from the labelled templates."""
    labelled = synthesize_posts(spark, rows, materials(spark, folder), seed, DEFAULT_BASE, with_labels=True)
    return fit_tone_model(labelled, read_vocabulary(spark, folder))


def tone_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted tone of every post with non-empty text: ``file_name, id, text, tone``."""
    model = train_tone_model(spark, folder)
    posts = read_text_table(spark, folder, "tweets").select("file_name", "id", "text")
    posts = posts.where(F.length("text") > 0)
    return predict_tone(model, posts, read_vocabulary(spark, folder))


def tone_mix_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """How each team is talked about: ``team, posts, praise, criticism, neutral`` (post counts).

    Tagged posts are scored by the tone model and counted per team in one
    aggregation; the three tone columns add up to ``posts``.
    """
    from terrace.operators import mentions as M

    vocab = read_vocabulary(spark, folder)
    model = train_tone_model(spark, folder)
    posts = read_text_table(spark, folder, "tweets").select("text", "country")
    scored = predict_tone(model, M.lookup_team(M.tagged_posts(posts, vocab), vocab), vocab)
    return scored.groupBy("team").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(F.col("tone") == t).alias(t) for t in ("praise", "criticism", "neutral")],
    )
