"""Training corpus pipeline: from raw documents to a shuffled mix of sources.

Each stage takes ``(spark, docs, folder)`` and returns what is left for the
next one; :func:`run` writes every stage's result as Parquet and reads it back,
so a failed run has lost no finished stage and no plan spans two of them. The
first four stages keep the columns of ``docs`` and only remove documents. The
last one gives every document its places in the mix.

Every row is a document of its own, also where rows share a ``doc_id`` or have
none. The ids only decide which of several copies stays. A null text counts as
empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.decontaminate import benchmark_leaks
from terrace.llm.exact_dedup import exact_duplicates
from terrace.llm.language import MIN_SCORE, UNKNOWN, fit_languages, is_held_out, predict_languages
from terrace.llm.mixing import mix_sources
from terrace.llm.simhash import near_duplicates
from terrace.llm.sizes import broadcast_if_small
from terrace.plans.workspace import run_folder, staged
from terrace.sources.tables import read_table

PLACE_COLUMNS = ("mix_epoch", "mix_block", "mix_position")


ROW = "corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row, the same on every read.

    A row read from Parquet is known by its file and its place in it, so the
    texts need not be written down to number them. Other tables are.
    """
    try:
        placed = docs.withColumns({"_file": F.col("_metadata.file_path"), ROW: F.col("_metadata.row_index")})
    except AnalysisException:
        return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")
    # One row per file.
    files = placed.select("_file").distinct()
    files = files.withColumn("_first", F.row_number().over(Window.orderBy("_file")).cast("long") * F.lit(1 << 36)).checkpoint()
    return placed.join(F.broadcast(files), "_file").withColumn(ROW, F.col("_first") + F.col(ROW)).drop("_file", "_first")


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the rows in ``gone``; texts only move when that list is long."""
    return docs.join(broadcast_if_small(gone.select(ROW)), ROW, "left_anti").drop(ROW)


def _all_but_first(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of each group (``doc_id`` as row number, ``of``) but the one with the smallest id; rows without an id come last."""
    members = groups.select(F.col("doc_id").alias(ROW), "of").join(docs.select(ROW, "doc_id"), ROW).checkpoint()
    first = members.groupBy("of").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return members.join(first.select(f"first.{ROW}"), ROW, "left_anti")


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the classifier recognises."""
    network = fit_languages(docs.where(~is_held_out("doc_id")), "doc_id", "text", "lang")
    found = predict_languages(docs, network)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= MIN_SCORE))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    docs = _numbered(docs)
    copies = exact_duplicates(docs, ROW).where("group_size > 1")
    return _without(docs, _all_but_first(docs, copies.withColumnRenamed("keep_id", "of")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    docs = _numbered(docs)
    return _without(docs, _all_but_first(docs, near_duplicates(docs, ROW).withColumnRenamed("component_id", "of")))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    docs = _numbered(docs)
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark"), ROW)
    return _without(docs, leaks.select(F.col("doc_id").alias(ROW)).distinct())


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents at their places in the mix: a row for each, with ``mix_epoch, mix_block, mix_position``."""
    docs = _numbered(docs).drop(*PLACE_COLUMNS)
    places = mix_sources(docs, ROW).select(
        F.col("doc_id").alias(ROW), *[F.col(c.removeprefix("mix_")).alias(c) for c in PLACE_COLUMNS]
    )
    return docs.join(places, ROW).drop(ROW)


STAGES = [
    ("language identification", identified_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; results are kept under the session's shared folder."""
    docs, out = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
