"""Text operators of the word report: tokenizing, cleaning, counting and ranking terms.

Every operator takes a DataFrame and column names and returns a DataFrame; the
caller owns the session and the sources. Counting is a plain ``groupBy`` so
Spark aggregates partially on the map side before the shuffle, which also
absorbs the skew of very common words.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from terrace.functions import text as T
from terrace.operators.ranking import attach_row, top_k


def tokenize(df: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word of ``col``: ``pos`` (0-based within the line) and ``token``, case kept."""
    keep = keep or []
    return df.select(*keep, F.posexplode(T.word_array(col)).alias("pos", "token"))


def clean_lines(df: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Non-term characters to spaces, lowercase; drops lines that end up empty.

    Lines of only spaces or tabs are kept: they are not empty.
    """
    keep = keep or []
    out = df.select(*keep, T.clean_line(col).alias("line"))
    return out.where(F.length("line") > 0)


def split_terms(df: DataFrame, col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per whitespace-separated piece of a cleaned line: ``term_index``, ``token``."""
    keep = keep or []
    return df.select(*keep, F.posexplode(T.split_clean(col)).alias("term_index", "token"))


def terms(df: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per term occurrence of raw lines, cleaning and splitting in one pass."""
    keep = keep or []
    return df.select(*keep, F.explode(T.term_array(col)).alias("token"))


@F.pandas_udf(StringType())
def _nfkc(values: pd.Series) -> pd.Series:
    """Unicode compatibility normalization (NFKC), the one step Spark has no built-in for."""
    return values.str.normalize("NFKC")


def normalize_column(token: Column | str) -> Column:
    """NFKC, lowercase, strip non-[a-z0-9] edges; null becomes ''.

    Stripping the edges also removes any surrounding whitespace, so no separate
    trim is needed.
    """
    c = F.col(token) if isinstance(token, str) else token
    return F.coalesce(T.strip_token_edges(F.lower(_nfkc(c))), F.lit(""))


def normalize_tokens(df: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Whitespace tokens of ``col`` with their normalized form.

    Columns: ``keep...``, ``token_index``, ``token``, ``normalized``. Tokens whose
    normalized form is empty (punctuation, CJK only) are kept.
    """
    keep = keep or []
    pieces = df.select(*keep, F.posexplode(T.split_clean(col)).alias("token_index", "token"))
    return pieces.withColumn("normalized", normalize_column("token"))


def text_totals(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row: ``total_lines`` (every row) and ``total_words``; both 0 on empty input."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.coalesce(F.sum(T.word_count(col)), F.lit(0)).cast("long").alias("total_words"),
    )


def term_frequencies(lines: DataFrame, col: str = "value") -> DataFrame:
    """Exact ``count`` of every term over all lines: ``token``, ``count``."""
    return terms(lines, col).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def top_terms(freq: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent terms: ``rank``, ``token``, ``count``; ties broken by token."""
    return top_k(freq, k, [F.col("count").desc(), F.col("token").asc()]).select(
        "rank", "token", "count"
    )


def word_report(lines: DataFrame, col: str = "value", k: int = 50) -> DataFrame:
    """Totals and top terms as one report: ``rank, token, count, total_lines, total_words``.

    The totals are a global aggregate, so exactly one row: it is broadcast and
    attached to each of the at most ``k`` ranked rows. No rows on empty input.
    """
    return attach_row(top_terms(term_frequencies(lines, col), k), text_totals(lines, col))


def term_document_frequency(lines: DataFrame, doc_col: str, col: str = "value") -> DataFrame:
    """Per term: ``files`` holding it and total ``count`` of occurrences.

    Counting per (term, document) first keeps the second aggregation small: it
    sees one row per distinct pair, not per occurrence.
    """
    per_doc = terms(lines, col, keep=[doc_col]).groupBy("token", doc_col).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("long").alias("count")
    )


def word_term_gaps(lines: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Lines whose word count and term count differ: ``keep..., words, terms``."""
    keep = keep or []
    counted = lines.select(*keep, T.word_count(col).alias("words"), T.term_count(col).alias("terms"))
    return counted.where(F.col("words") != F.col("terms"))
