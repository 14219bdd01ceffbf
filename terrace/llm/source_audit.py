"""How far the sources of a language differ in their words, and by which words.

Texts that stand in many rows are counted once: identical texts of a language
are grouped, with the number of rows in each source, so that a text is split
into terms once and its counts are added with those numbers as weights.

Every source of a language gives every term a share of one thousand million,
smoothed so that no share is zero. The divergence of source ``p`` from ``q`` is
the sum of ``(p - q)^2 / q`` over all terms. Most terms are missing in most
sources and have the same smallest share there. So the sum is taken for the
smallest shares first, then corrected for the terms that one of the two sources
holds, which are grouped by share, and at last for the terms that both hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.llm.blocks import byte_blocks
from terrace.llm.sizes import broadcast_if_small
from terrace.plans.workspace import staged
from terrace.sources.tables import read_table

MIN_DOCS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000

# ASCII letters in lower case and all non-ASCII bytes make up terms; other bytes separate them.
_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# Terms counted in a task before they are passed on.
_HELD_TERMS = 500_000
_COUNTS = "lang string, source string, term string, docs long, n long"


def collapsed_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``lang, text`` with ``held`` (``source, rows`` of each source), and all pairs ``lang, source``."""
    keyed = docs.withColumns({"k": F.xxhash64(F.lit(0), "text"), "l": F.xxhash64(F.lit(1), "text")})
    rows = keyed.groupBy("lang", "k", "l", "source").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    copied = rows.groupBy("lang", "k", "l").agg(
        F.sum("rows").alias("total"), F.collect_list(F.struct("source", "rows")).alias("held")
    )
    marked = keyed.join(broadcast_if_small(copied.where("total > 1").drop("total")), ["lang", "k", "l"], "left")
    alone = F.array(F.struct("source", F.lit(1).cast("long").alias("rows"))).alias("held")
    texts = marked.where("held IS NULL").select("lang", "text", alone).union(
        marked.where("held IS NOT NULL").dropDuplicates(["lang", "k", "l"]).select("lang", "text", "held")
    )
    return texts, rows.select("lang", "source").distinct()


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows and occurrences of each term per language and source, added up within the task."""
    docs: dict[tuple, Counter] = defaultdict(Counter)
    counts: dict[tuple, Counter] = defaultdict(Counter)

    def passed_on() -> Iterator[pd.DataFrame]:
        for (lang, source), of in counts.items():
            if of:
                terms = [t.decode() for t in of]
                in_docs = [docs[lang, source][t] for t in of]
                yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "docs": in_docs, "n": list(of.values())})
        docs.clear()
        counts.clear()

    held_terms = 0
    for batch in batches:
        for lang, text, held in zip(batch["lang"], batch["text"], batch["held"]):
            in_text: Counter = Counter()
            for piece in byte_blocks(text):
                in_text.update(piece.translate(_LETTERS).split())
            for source, rows in ((h["source"], h["rows"]) for h in held):
                of, in_docs = counts[lang, source], docs[lang, source]
                before = len(of)
                of.update(in_text if rows == 1 else {t: n * rows for t, n in in_text.items()})
                in_docs.update(in_text.keys() if rows == 1 else dict.fromkeys(in_text, rows))
                held_terms += len(of) - before
            if held_terms > _HELD_TERMS:
                yield from passed_on()
                held_terms = 0
    yield from passed_on()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (n + 1) / (total + terms))``, exactly."""
    part = (n + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)"))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Rows of part ``pair`` hold the divergence from each other source
    (``item``). Rows of part ``term`` hold the 200 terms (``item``) that the
    source uses more than the language as a whole, by their share of the
    divergence. Ranks go by value, then item. Terms are runs of ASCII letters,
    in lower case, and non-ASCII characters; those in fewer than three
    documents of the language don't count. Nulls count as empty strings. A
    source without terms is compared like any other; an empty table gives no
    rows.
    """
    known = {"lang": F.col(lang), "source": F.col(source), "text": F.col(text)}
    texts, groups = collapsed_texts(docs.select(*[F.coalesce(c, F.lit("")).alias(name) for name, c in known.items()]))
    counted = texts.select("lang", F.col("text").cast("binary").alias("text"), "held").mapInPandas(_count_terms, _COUNTS)
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    counts = staged(counts, "term-counts")

    frequent = counts.groupBy("lang", "term").agg(F.sum("docs").alias("in_docs"), F.sum("n").alias("lang_n"))
    frequent = frequent.where(F.col("in_docs") >= MIN_DOCS).drop("in_docs").checkpoint()
    held = counts.drop("docs").join(frequent, ["lang", "term"]).checkpoint()
    langs = frequent.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sized = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sized = broadcast_if_small(sized.withColumn("least", _share(F.lit(0), F.col("total"), F.col("terms"))))

    share = _share(F.col("n"), F.col("total"), F.col("terms")).alias("p")
    of_lang = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")
    shares = held.join(sized, ["lang", "source"]).select("lang", "source", "term", "least", share, of_lang).checkpoint()

    terms = shares.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    top = terms.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return _pairs(sized, shares).withColumn("rank", rank).union(top)


def _pairs(sized: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, source, part, item, value`` for each two sources of a language."""
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    neither = _gap(p0, q0)
    one = sized.select("lang", "source", F.col("least").alias("p0"), "terms")
    other = sized.select("lang", F.col("source").alias("item"), F.col("least").alias("q0"))
    of = ["lang", "source", "item"]
    both_ways = one.join(other, "lang").where("source <> item")
    least = both_ways.select(*of, (F.col("terms") * neither).alias("value"))

    # Terms of one source, by share, against the smallest share of the other.
    levels = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("m")).checkpoint()
    only_p = levels.join(both_ways.select(*of, "p0", "q0"), ["lang", "source"])
    only_q = levels.toDF("lang", "item", "q", "m").join(both_ways.select(*of, "p0", "q0"), ["lang", "item"])

    # Terms of both: a list per term, with one entry for each source that holds it.
    entry = F.struct("source", "p", F.col("least").alias("p0"))
    sources = shares.groupBy("lang", "term").agg(F.collect_list(entry).alias("held")).where(F.size("held") > 1)
    first = sources.select("lang", "held", F.inline("held"))
    met = first.select("lang", "source", "p", "p0", F.inline("held").alias("item", "q", "q0")).where("source <> item")
    parts = [
        least,
        only_p.select(*of, (F.col("m") * (_gap(p, q0) - neither)).alias("value")),
        only_q.select(*of, (F.col("m") * (_gap(p0, q) - neither)).alias("value")),
        met.select(*of, (_gap(p, q) - _gap(p, q0) - _gap(p0, q) + neither).alias("value")),
    ]
    summed = [part.groupBy(*of).agg(F.sum("value").alias("value")) for part in parts]
    total = summed[0].union(summed[1]).union(summed[2]).union(summed[3]).groupBy(*of).agg(F.sum("value").alias("value"))
    return total.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources in the ``documents`` table."""
    return source_divergence(read_table(spark, folder, "documents"))
