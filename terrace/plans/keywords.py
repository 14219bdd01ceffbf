"""What a corpus of text files is about: a search index, keywords per file, phrases and themes.

All jobs read ``text_lines`` (``file_name, line_no, value``) and use the terms
of :mod:`terrace.functions.text`, so a word counts the same in every report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import text as T
from terrace.operators import text as TX
from terrace.operators.ranking import attach_row, rank_within, top_k
from terrace.operators.topics import topic_shares
from terrace.plans.workspace import run_folder, staged
from terrace.sources.tables import read_text_table


def term_postings(lines: DataFrame) -> DataFrame:
    """The files and lines holding each term: ``token, file_name, count, lines`` (ascending, each once)."""
    found = TX.terms(lines, "value", keep=["file_name", "line_no"])
    return found.groupBy("token", "file_name").agg(
        F.count(F.lit(1)).alias("count"), F.array_sort(F.collect_set("line_no")).alias("lines")
    )


def search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the index of all terms to ``out`` and return it: ``token, file_name, count, lines``.

    The table is sorted by term, then file. Parquet keeps the smallest and
    largest term of every file and page, so :func:`find_term` reads only those
    that can hold its term. ``out`` is a fresh folder under the shared
    checkpoint dir by default.
    """
    target = out or run_folder(spark, "search_index")
    term_postings(read_text_table(spark, folder, "text_lines")).orderBy("token", "file_name").write.parquet(target)
    return spark.read.parquet(target)


def find_term(index: DataFrame, term: str) -> DataFrame:
    """The files and lines that hold ``term``, in any ASCII case."""
    return index.where(F.col("token") == term.lower())


def file_keywords(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` terms that set each file apart: ``file_name, rank, token, count, score``.

    The score is the term's count in the file times the logarithm of how rare
    files with the term are (TF-IDF). Terms in every file score 0 and are left out.
    """
    lines = read_text_table(spark, folder, "text_lines")
    counts = TX.terms(lines, "value", keep=["file_name"]).groupBy("file_name", "token").agg(
        F.count(F.lit(1)).alias("count")
    )
    counts = staged(counts, "file_terms")
    holding = staged(counts.groupBy("token").agg(F.count(F.lit(1)).alias("_holding")), "term_files")
    files = lines.select("file_name").distinct().agg(F.count(F.lit(1)).alias("_files"))
    score = F.round(F.col("count") * F.log(F.col("_files") / F.col("_holding")), 6)
    scored = attach_row(counts.join(holding, "token"), files).withColumn("score", score).where("score > 0")
    top = rank_within(scored, ["file_name"], [F.col("score").desc(), F.col("token").asc()], k)
    return top.select("file_name", "rank", "token", "count", "score")


def _log_likelihood(both: Column, first: Column, second: Column, pairs: Column) -> Column:
    """Dunning's log-likelihood ratio of a pair, from the pairs with both words, either word, and all pairs."""
    cells = [
        (both, first, second),
        (first - both, first, pairs - second),
        (second - both, pairs - first, second),
        (pairs - first - second + both, pairs - first, pairs - second),
    ]
    terms = [
        F.when(seen > 0, seen * F.log(seen / (row.cast("double") * column / pairs))).otherwise(0.0)
        for seen, row, column in cells
    ]
    return 2 * (terms[0] + terms[1] + terms[2] + terms[3])


def key_phrases(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` pairs of neighbouring terms that stand together far more often than chance.

    Columns: ``rank, first, second, count, score``. Pairs never cross lines.
    """
    lines = read_text_table(spark, folder, "text_lines").select(T.term_array("value").alias("_terms"))
    neighbours = F.arrays_zip(
        F.slice("_terms", 1, F.greatest(F.size("_terms") - 1, F.lit(0))).alias("first"),
        F.slice("_terms", 2, F.size("_terms")).alias("second"),
    )
    pairs = lines.where(F.size("_terms") > 1).select(F.inline(neighbours).alias("first", "second"))
    pairs = staged(pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")), "term_pairs")
    firsts = staged(pairs.groupBy("first").agg(F.sum("count").alias("_first")), "first_terms")
    seconds = staged(pairs.groupBy("second").agg(F.sum("count").alias("_second")), "second_terms")
    counted = attach_row(pairs.join(firsts, "first").join(seconds, "second"), pairs.agg(F.sum("count").alias("_pairs")))
    by_chance = F.col("_first").cast("double") * F.col("_second") / F.col("_pairs")
    score = _log_likelihood(F.col("count"), F.col("_first"), F.col("_second"), F.col("_pairs"))
    scored = counted.where(F.col("count") > by_chance).select("first", "second", "count", F.round(score, 3).alias("score"))
    order = [F.col("score").desc(), F.col("first").asc(), F.col("second").asc()]
    return top_k(scored, k, order).select("rank", "first", "second", "count", "score")


def text_topics(spark: SparkSession, folder: str, topics: int = 10) -> DataFrame:
    """The themes that run through the files and each file's share of them: ``file_name, topic, share, words``."""
    return topic_shares(read_text_table(spark, folder, "text_lines"), topics)
