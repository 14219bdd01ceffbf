"""Word-report jobs over a folder of tables.

``text_lines`` holds one row per line of essay files (``file_name``,
``line_no``, ``value``); ``documents`` holds whole documents (``doc_id``,
``text``). Each job is a function of the session and the folder holding the
tables, returning a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions import text as T
from terrace.operators import text as TX
from terrace.operators.ranking import attach_row, rank_within
from terrace.sources.tables import read_text_table

LINE_KEYS = ["file_name", "line_no"]

# Counters kept by the frequent-items summary of approx_top_terms. The summary is
# exact while it sees fewer distinct terms than about 3/4 of this; beyond that a
# count is off by at most about 3.5 / (this size) of all occurrences, far below
# the 0.1 % selection margin, and the candidates it names are then recounted.
TOP_TERMS_SUMMARY_SIZE = 1 << 17


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "text_lines")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "documents").select("doc_id", "text")


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every line, case kept: ``file_name, line_no, pos, token``."""
    return TX.tokenize(_lines(spark, folder), "value", keep=LINE_KEYS)


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, lowercased lines, empty results dropped: ``file_name, line_no, line``."""
    return TX.clean_lines(_lines(spark, folder), "value", keep=LINE_KEYS)


def split_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of every cleaned line: ``file_name, line_no, term_index, token``."""
    cleaned = _lines(spark, folder).select(*LINE_KEYS, T.clean_line("value").alias("line"))
    return TX.split_terms(cleaned, "line", keep=LINE_KEYS)


def normalize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace tokens with NFKC-normalized forms: ``file_name, line_no, token_index, token, normalized``."""
    return TX.normalize_tokens(_lines(spark, folder), "value", keep=LINE_KEYS)


def text_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``total_lines, total_words`` over all lines, in one scan."""
    return TX.text_totals(_lines(spark, folder), "value")


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ``token, count`` over all lines."""
    return TX.term_frequencies(_lines(spark, folder), "value")


def top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent terms: ``rank, token, count``."""
    return TX.top_terms(TX.term_frequencies(_lines(spark, folder), "value"), 50)


def word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and top 50 terms of all lines: ``rank, token, count, total_lines, total_words``."""
    return TX.word_report(_lines(spark, folder), "value", 50)


def file_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """The word report of each file on its own: ``file_name, rank, token, count, total_lines, total_words``.

    Per-file term counts aggregate partially before the shuffle; the per-file
    ranking then sorts distinct terms of one file, not its occurrences.
    """
    lines = _lines(spark, folder)
    totals = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.sum(T.word_count("value")).cast("long").alias("total_words"),
    )
    counts = TX.terms(lines, "value", keep=["file_name"]).groupBy("file_name", "token").agg(
        F.count(F.lit(1)).alias("count")
    )
    top = rank_within(counts, ["file_name"], [F.col("count").desc(), F.col("token").asc()], 50)
    return top.join(totals, "file_name").select(
        "file_name", "rank", "token", "count", "total_lines", "total_words"
    )


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per term, the files holding it and its occurrences: ``token, files, count``."""
    return TX.term_document_frequency(_lines(spark, folder), "file_name", "value")


def word_term_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Lines where the two tokenizers disagree: ``file_name, line_no, words, terms``."""
    return TX.word_term_gaps(_lines(spark, folder), "value", keep=LINE_KEYS)


def approx_distinct_terms(spark: SparkSession, folder: str, lg_entries: int = 16) -> DataFrame:
    """Estimated number of distinct terms from a theta sketch: ``distinct_terms``.

    Each task keeps at most 2^``lg_entries`` hashes (512 KiB by default), so
    memory stays bounded at any scale; the estimate is exact below that many
    distinct terms and within about 1/sqrt(2^lg_entries) (0.4 %) above it.
    """
    toks = TX.terms(_lines(spark, folder), "value")
    sketch = F.theta_sketch_agg("token", lg_entries)
    return toks.agg(F.theta_sketch_estimate(sketch).cast("double").alias("distinct_terms"))


def approx_top_terms(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent terms from a bounded frequent-items summary: ``token, count``.

    Each task keeps a fixed-size frequent-items summary instead of an exact
    table of all terms; the merged summary names ``4k`` candidates. A second
    pass counts only those candidates (a broadcast semi-join against at most
    ``4k`` strings), so the returned counts are exact for the returned terms
    and no full count table is ever built, whatever the corpus size.
    """
    toks = TX.terms(_lines(spark, folder), "value")
    summary = toks.agg(
        F.expr(f"approx_top_k(token, {4 * int(k)}, {TOP_TERMS_SUMMARY_SIZE})").alias("top")
    )
    candidates = summary.select(F.explode("top.item").alias("token"))
    counted = toks.join(F.broadcast(candidates), "token", "left_semi").groupBy("token").agg(
        F.count(F.lit(1)).alias("count")
    )
    top = counted.orderBy(F.col("count").desc(), F.col("token").asc()).limit(int(k))
    return top.select("token", F.col("count").cast("double").alias("count"))


def document_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most frequent terms of the ``documents`` table: ``rank, token, count``.

    Line feeds are whitespace, so terms come straight from the whole text.
    """
    return TX.top_terms(TX.term_frequencies(_documents(spark, folder), "text"), 50)


def document_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word report over ``documents``, each text split into lines at line feeds.

    A text with k line feeds has k+1 lines, so the line total is a sum of
    counts and no document is exploded into lines; words never span a line feed.
    """
    docs = _documents(spark, folder).where(F.col("text").isNotNull())
    totals = docs.agg(
        F.coalesce(F.sum(F.regexp_count("text", F.lit("\n")) + 1), F.lit(0)).cast("long").alias("total_lines"),
        F.coalesce(F.sum(T.word_count("text")), F.lit(0)).cast("long").alias("total_words"),
    )
    top = TX.top_terms(TX.term_frequencies(docs, "text"), 50)
    return attach_row(top, totals).select("rank", "token", "count", "total_lines", "total_words")
