"""Mixing sources to target weights by temperature.

A source's share of all tokens, ``p``, is raised to an exponent between 0 and
1 and normalised: 1 keeps the natural mix, 0 makes all sources equal. The
exponent is found by bisection, so that the mix meets either a limit on how
often a small source is repeated or a target entropy.

The weights are then realised without sampling. Each source's documents are
laid end to end in a random order, in a new order for each further epoch,
until the source has filled its budget. The whole is cut into blocks of a
fixed number of tokens that each hold every source in its target share, and
documents are shuffled within their block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.sources.tables import read_table

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1 << 20

# Documents of a source whose places are summed up in one task, on average.
BUCKET_DOCS = 10_000

# Exponents tried in one pass over the sources; each pass gains six bisection steps.
_TRIED = 64


def mixing_exponent(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent that just meets one of two targets, for sources with their ``tokens``.

    ``max_repeats``: the smallest exponent (flattest mix) at which no source is
    used more than so many times as often as the largest one.
    ``entropy``: the largest exponent at which the weights' entropy is at least
    this share (0 to 1) of the entropy of equal weights.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    total, n, most = sources.agg(F.sum("tokens"), F.count(F.lit(1)), F.max("tokens")).first()
    if n < 2:
        return 1.0
    logp = F.log(F.col("tokens") / F.lit(float(total)))
    power = F.exp(F.col("a") * F.col("logp"))
    spread = F.exp((1 - F.col("a")) * (F.lit(math.log(most / total)) - F.col("logp")))
    if max_repeats is not None:
        low_enough: Callable = lambda r: r["repeats"] > max_repeats
    else:
        low_enough = lambda r: r["entropy"] >= entropy * math.log(n)
    low, high = 0.0, 1.0
    for _ in range(5):
        step = (high - low) / _TRIED
        tried = F.array(*[F.lit(low + step * i) for i in range(_TRIED + 1)])
        at = sources.select(logp.alias("logp"), F.explode(tried).alias("a")).groupBy("a").agg(
            F.max(spread).alias("repeats"),
            (F.log(F.sum(power)) - F.first("a") * F.sum(power * F.col("logp")) / F.sum(power)).alias("entropy"),
        )
        below = [r["a"] for r in at.collect() if low_enough(r)]
        low = max(below, default=low)
        high = min(high, low + step)
    return high if max_repeats is not None else low


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    max_repeats: float | None = MAX_REPEATS,
    entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, source, tokens, epoch, block, position``: one row per place of a document in the mix.

    The budget is the smallest in which the largest source, which has the
    lowest rate, is used once: every document has a place and none is lost.
    Tokens are words plus one for the end of the text, so an empty or null text
    counts one. A null source is a source of its own. Rows that share an id
    are one document, with their tokens together and the first of their
    sources; so are rows without an id. An empty table gives an empty mix.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("tokens"))
    sized = sized.groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("tokens").alias("tokens")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")).checkpoint()
    most = sources.agg(F.max("tokens")).first()[0] or 1
    flat = 1 - mixing_exponent(sources, max_repeats, entropy)
    rates = sources.select(
        F.col("source").alias("of"),
        F.pow(F.lit(most) / F.col("tokens"), F.lit(flat)).alias("rate"),
        F.ceil(F.col("docs") / BUCKET_DOCS).alias("buckets"),
        F.col("tokens").alias("size"),
    ).checkpoint()
    budget = rates.agg(F.sum(F.col("rate") * F.col("size"))).first()[0] or 0
    blocks = math.ceil(budget / block_tokens)

    epochs = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("rate") - 1e-9), F.lit(1)).cast("int") - 1))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", "doc_id"), 11) * F.lit(2.0**-53)
    drawn = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).select("*", epochs.alias("epoch"))
    drawn = drawn.withColumn("chance", chance).withColumn("bucket", F.floor(F.col("chance") * F.col("buckets")))

    # A document's place: the tokens of earlier buckets of its source, then those before it in its own.
    bucket = ["source", "epoch", "bucket"]
    earlier = Window.partitionBy("source").orderBy("epoch", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy(*bucket).agg(F.sum("tokens").alias("held"))
    starts = starts.select(*bucket, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy(*bucket).orderBy("chance", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    within = drawn.withColumn("within", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    same = [within[c].eqNullSafe(starts[c]) for c in bucket]
    at = (F.col("start") + F.col("within")) / (F.col("rate") * F.col("size"))
    placed = within.join(starts, same).select(
        "doc_id", within["source"], "tokens", within["epoch"], at.alias("at")
    ).where((F.col("epoch") == 0) | (F.col("at") < 1 - 1e-9))
    placed = placed.withColumn("block", F.least(F.floor(F.col("at") * blocks), F.lit(blocks - 1)).cast("long"))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "epoch", "doc_id"), "doc_id", "epoch")
    return placed.select(
        "doc_id", "source", "tokens", "epoch", "block", F.row_number().over(shuffled).cast("long").alias("position")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed by source."""
    return mix_sources(read_table(spark, folder, "documents"))
