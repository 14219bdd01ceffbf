"""Exact duplicates by content-defined chunk recipes, in Spark expressions only.

Each text is normalised (every run of white space becomes one space) and cut
into chunks at sentence ends, so the cuts follow the content and equal
passages give equal chunks. A text's recipe is the ordered list of its chunk
identifiers. Texts are equal exactly when their recipes are, provided that no
two different chunks share an identifier. That is not assumed but verified:
the distinct chunks are gathered once with their identifiers, and if two of
them clash, all identifiers are drawn anew with the next seed.

Long texts are thus moved once at most, as distinct chunks; grouping, and the
join that tells every document its group, move recipes of 16 bytes a chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.tables import read_table

# Single spaces stay as they are; only other white space has to be replaced.
_BLANKS = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Up to the first sentence end after 400 characters; without one within 2,000, those 2,000.
_CHUNK = r"(?s).{400,2000}?[.!?。！？](?= )|.{1,2000}"


def normalized(text: str) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _BLANKS, " ")


def chunk_id(chunk: Column, seed: int) -> Column:
    """128 bits of a chunk's hash."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("h"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("l"))


def verified_seed(chunks: DataFrame, identify: Callable[[Column, int], Column] = chunk_id) -> int:
    """The first seed whose identifiers tell all distinct values of the column ``chunk`` apart."""
    for seed in count():
        distinct = chunks.select(identify(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return seed
    raise AssertionError("unreachable")


def exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    identify: Callable[[Column, int], Column] = chunk_id,
) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``: one row per row of ``docs``.

    Of equal texts the row with the smallest id is kept; among rows that
    repeat that id, one is. A null text counts as empty. Rows without an id
    come last, so one of them is kept only if its group has no id at all, and
    ``keep_id`` is then null. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalized(text).alias("norm"))
    chunks = F.regexp_extract_all("norm", F.lit(_CHUNK), F.lit(0))
    seed = verified_seed(texts.select(F.explode(chunks).alias("chunk")), identify)
    recipes = texts.select(
        "doc_id",
        F.sha2(F.col("norm").cast("binary"), 256).alias("text_sha256"),
        F.transform(chunks, lambda c: identify(c, seed)).alias("recipe"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    groups = recipes.groupBy("recipe").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
