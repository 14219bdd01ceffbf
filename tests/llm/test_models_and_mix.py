"""Classifiers by held-out accuracy, the source mix by its weights, and the whole pipeline."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from frames import data_dir
from terrace.llm import language, mixing, toxicity
from terrace.sources.tables import read_table

RNG = random.Random(9)


def test_languages_of_held_out_documents(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    got = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(got) > 200 and sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_have_no_language(make_docs):
    texts = ["some words here"] * 8 + [None, "", "12 !?", " "]
    got = language.identify_languages(make_docs(texts)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["en"] * 8 + ["und"] * 4
    unlabelled = make_docs(texts).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify_languages(unlabelled).collect()} == {"und"}


def test_prediction_tables_equal_the_filters():
    network = language.ByteNetwork(["a", "b"])
    windows, sizes = language.windows_of("Größe und Maß, ".encode() * 40)
    assert sizes.sum() == len("Größe und Maß, ".encode() * 40)
    peaks = [
        max(sum(f[i][x[at + i], k] for i in range(len(f))) for at in range(language._REACH))
        for x in windows[:1] for f in network.filters for k in range(language.FILTERS)
    ]
    logits = [sum(max(p, 0) * w for p, w in zip(peaks, column)) + column[-1] for column in network.dense.T]
    want = 1 / (1 + math.exp(logits[1] - logits[0]))
    assert network.predict(windows, network.pair_tables())[0, 0] == pytest.approx(want, abs=1e-4)


def test_toxicity_of_documents_not_learned_from(spark, make_docs):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    odd = F.pmod("doc_id", F.lit(2)) == 1
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, labels.where(odd), ["low_quality", "toxic"])
    seen = Counter((r.label, r.toxic >= toxicity.THRESHOLD) for r in scored.join(
        labels.where(~odd).select("doc_id", F.col("toxic").alias("label")), "doc_id").collect())
    assert seen[1, True] >= 0.8 * (seen[1, True] + seen[1, False])
    assert seen[0, True] <= 0.01 * (seen[0, True] + seen[0, False])


def test_toxicity_without_labels_or_text(spark, make_docs):
    docs = make_docs([None, "", "words"])
    labels = spark.createDataFrame([(0, 1), (2, None)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels, ["toxic"]).count() == 3
    assert {r.toxic for r in toxicity.score_toxicity(docs, labels.where("false"), ["toxic"]).collect()} == {0.0}


def _sources(spark, tokens):
    return spark.createDataFrame([(f"s{i}", t) for i, t in enumerate(tokens)], "source string, tokens long")


def test_exponent_meets_its_target(spark):
    tokens = [1000, 100, 10]
    exponent = mixing.mixing_exponent(_sources(spark, tokens), max_repeats=4.0)
    assert 100 ** (1 - exponent) == pytest.approx(4.0, rel=1e-5)
    exponent = mixing.mixing_exponent(_sources(spark, tokens), entropy=0.8)
    weights = [t**exponent for t in tokens]
    weights = [w / sum(weights) for w in weights]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.8 * math.log(3), rel=1e-5)
    assert mixing.mixing_exponent(_sources(spark, [5, 5]), max_repeats=2.0) == pytest.approx(0.0, abs=1e-6)


def test_mix_uses_every_document_and_meets_the_weights(spark, make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 20)
    sizes = [("big", 600), ("small", 60), (None, 150)]
    rows = [(f"{s}", s, " ".join(["w"] * RNG.randrange(1, 20))) for s, n in sizes for _ in range(n)]
    docs = spark.createDataFrame([(i, s, t) for i, (_, s, t) in enumerate(rows)], "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, max_repeats=3.0, block_tokens=1000).collect()
    assert {r.doc_id for r in got} == set(range(len(rows)))
    held = Counter()
    for i, (_, s, t) in enumerate(rows):
        held[s] += len(t.split()) + 1
    flat = math.log(3.0) / math.log(held["big"] / held["small"])
    placed = Counter()
    for r in got:
        placed[r.source] += r.tokens
    for s in held:
        assert placed[s] == pytest.approx(held[s] * (held["big"] / held[s]) ** flat, abs=25)
    blocks = {b: [r for r in got if r.block == b] for b in {r.block for r in got}}
    assert all(sorted(r.position for r in b) == list(range(1, len(b) + 1)) for b in blocks.values())
    assert all(abs(sum(r.tokens for r in b) - 1000) < 120 for b in blocks.values())
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)


def test_pipeline_stages_remove_what_they_should(spark, tmp_path):
    filler = lambda: " ".join(RNG.choice(["the", "house", "stood", "by", "water", "and", "trees"]) + str(RNG.randrange(99)) for _ in range(120))
    item = " ".join(f"question{i}" for i in range(30))
    texts = {i: filler() for i in range(1, 21)}
    texts |= {30: texts[3], 31: texts[4] + " end", 32: filler() + " " + item, 33: None, 34: "1234"}
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "z") for i, t in texts.items()] + [(None, filler(), None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, mix_block string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in left}
    assert ids - {31} == set(range(1, 21)) | {None}
    assert {r.text for r in left if r.doc_id == 3} == {texts[3]}


def test_pipeline_stages_tell_rows_with_equal_or_no_ids_apart(spark, make_docs, tmp_path):
    # Made-up texts: a benchmark item, and documents that share ids or lack them.
    item = " ".join(f"item{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    say = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [(None, say("a")), (None, say("a")), (5, say("a")), (None, say("b")), (None, say("b")), (5, say("c")), (3, say("c"))]
    rows += [(5, say("d")), (5, f"x {item} y"), (None, f"z {item}")]
    clean = [("3", say("c")), ("5", say("a")), ("5", say("d")), ("None", say("b"))]
    stages, folder = dict(corpus_pipeline.STAGES), str(tmp_path)
    texts = lambda docs: sorted((str(r.doc_id), r.text) for r in docs.collect())
    left = stages["benchmark decontamination"](spark, make_docs(rows), folder)
    assert len(texts(left)) == 8
    assert texts(stages["exact deduplication"](spark, left, folder)) == clean
    assert texts(stages["near deduplication"](spark, left, folder)) == clean
    mixed = stages["source mixing"](spark, left, folder).where("mix_epoch = 0")
    assert texts(mixed) == texts(left)
    assert mixed.select("mix_block", "mix_position").distinct().count() == 8


def test_pipeline_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, data_dir("sf0.001"))
        assert left.count() == 0 and left.columns[:5] == docs.columns, name


def test_an_id_shared_by_most_rows_is_learned_from_once(spark, make_docs, monkeypatch):
    rows = [(5, f"the same id {i}") for i in range(500)] + [(i, f"a text {i}") for i in range(6, 40)]
    seen = []
    monkeypatch.setattr(language.ByteNetwork, "fit", lambda self, windows, labels: seen.append(len(windows)) or self)
    monkeypatch.setattr(toxicity, "ToxicityChain", lambda features, tells, row, word, labels: seen.append(len(labels)))
    language.fit_languages(make_docs(rows), "doc_id", "text", "lang", train_texts=10)
    labels = spark.createDataFrame([(i, i % 2) for i in range(5, 40)], "doc_id long, toxic int")
    toxicity.score_toxicity(make_docs(rows), labels, ["toxic"], train_texts=20)
    assert 5 <= seen[0] <= 10 and seen[1] == 20
    assert language.identify_languages(make_docs(["x"]).limit(0)).collect() == []
