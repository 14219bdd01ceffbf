"""Tone model quality on fresh synthetic posts, with tag case and position varied."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import data_dir
from terrace.operators.synth import synthesize_posts
from terrace.operators.tone import predict_tone
from terrace.plans.generate import DEFAULT_BASE, materials
from terrace.plans.tone import train_tone_model
from terrace.sources.tables import read_vocabulary


def test_tone_accuracy_and_team_invariance(spark):
    folder = data_dir("sf0.01")
    model = train_tone_model(spark, folder)
    vocab = read_vocabulary(spark, folder)
    fresh = synthesize_posts(spark, 10_000, materials(spark, folder), 424242, DEFAULT_BASE, with_labels=True)
    varied = fresh.select(
        "id",
        F.col("tone").alias("truth"),
        F.when(F.col("id") % 3 == 0, F.upper("text"))
        .when(F.col("id") % 3 == 1, F.concat(F.lit("#"), F.upper(F.col("tag")), F.lit(" "), F.regexp_replace("text", "#[a-z]+$", "")))
        .otherwise(F.col("text"))
        .alias("text"),
        "team",
    )
    scored = predict_tone(model, varied, vocab)
    accuracy = scored.agg(F.avg((F.col("tone") == F.col("truth")).cast("double"))).first()[0]
    assert accuracy >= 0.95

    other = vocab.teams[0]
    swapped = varied.withColumn("text", F.replace("text", F.col("team"), F.lit(other)))
    a = predict_tone(model, varied, vocab).select("id", F.col("tone").alias("a"))
    b = predict_tone(model, swapped, vocab).select("id", F.col("tone").alias("b"))
    same = a.join(b, "id").agg(F.avg((F.col("a") == F.col("b")).cast("double"))).first()[0]
    assert same >= 0.95


def test_tone_mix_adds_up(spark):
    from terrace.plans.tone import tone_mix_per_team

    folder = data_dir("sf0.001")
    rows = tone_mix_per_team(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.praise + r.criticism + r.neutral == r.posts
