"""Mention operators of the leaderboard: match, enrich, count, merge and rank.

A post *mentions* a team through the leftmost whole-word vocabulary hashtag of
its text (see :mod:`terrace.functions.tags`). The per-post steps are narrow
projections and filters that work the same on batch and streaming DataFrames;
counting is a ``groupBy`` with map-side partial aggregation, so a team that
holds a large share of all posts (a hot key) is pre-aggregated in every task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions.posts import POST_COLUMNS, default_blank
from terrace.functions.tags import ANY_HASHTAG, Vocabulary, any_hashtags
from terrace.operators.ranking import rank_all

LEADERBOARD_KEYS = ["team", "country"]


def extract_tag(df: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``matched_hashtag``: leftmost vocabulary hashtag as written, '' if none."""
    return df.withColumn("matched_hashtag", vocab.first_tag(text))


def filter_tagged(df: DataFrame) -> DataFrame:
    """Keep rows whose ``matched_hashtag`` is not empty."""
    return df.where(F.length("matched_hashtag") > 0)


def tagged_posts(df: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """Posts holding a vocabulary hashtag, with ``matched_hashtag``.

    Matching is a generator that yields a post's leftmost tag, or nothing for
    an untagged post. A filter on a projected match would be pushed down as a
    copy of the regex, running it twice per post; rows generated here cannot
    be filtered below the generator, so the regex runs once.
    """
    match = F.filter(F.array(vocab.first_tag(text)), lambda m: F.length(m) > 0)
    return df.select("*", F.explode(match).alias("matched_hashtag"))


def untagged_posts(df: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """Posts with null, empty or tagless text; columns unchanged."""
    return df.where(~vocab.has_tag(text))


def lookup_team(df: DataFrame, vocab: Vocabulary, hashtag: str = "matched_hashtag") -> DataFrame:
    """Add ``team``: the display name of the hashtag, whatever case it was written in."""
    return df.withColumn("team", vocab.team_of(hashtag))


def default_country(df: DataFrame, col: str = "country", out: str | None = None) -> DataFrame:
    """Replace a null or empty ``col`` with '--' (into ``out`` when given)."""
    return df.withColumn(out or col, default_blank(col))


def enrich_posts(df: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """Tagged posts with ``matched_hashtag``, ``team`` and a defaulted ``country``."""
    return default_country(lookup_team(tagged_posts(df, vocab, text), vocab))


def mention_counts(enriched: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Posts per key (default team and country): ``keys..., mentions``."""
    keys = keys or LEADERBOARD_KEYS
    return enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias("mentions"))


def distinct_mention_counts(posts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Mentions per team and country counting each distinct post once; for tables and streams.

    A post is its five fields (null equal to null). Tagged posts are compared
    by a 256-bit digest, so neither shuffles nor a stream's state hold texts;
    untagged posts are dropped before, since tagging depends on the text alone.
    """
    tagged = tagged_posts(posts, vocab)
    digest = F.sha2(F.to_json(F.struct(*POST_COLUMNS)), 256)
    keyed = default_country(lookup_team(tagged.withColumn("_post", digest), vocab))
    return mention_counts(keyed.select("_post", *LEADERBOARD_KEYS).dropDuplicates(["_post"]))


def merge_counts(prior: DataFrame, delta: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``delta`` mentions into ``prior`` totals, null keys equal to null keys.

    Written as union-then-sum: one shuffle, partial aggregation on both sides,
    and associative and commutative by construction (an outer join would need
    null-safe keys and a coalesce on each side).
    """
    keys = keys or LEADERBOARD_KEYS
    cols = [*keys, F.col("mentions").cast("long").alias("mentions")]
    both = prior.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*keys).agg(F.sum("mentions").cast("long").alias("mentions"))


def rank_mentions(totals: DataFrame, keys: list[str] | None = None, distributed: bool = False) -> DataFrame:
    """Rank totals by mentions desc, then keys asc; null labels, and empty countries, shown as '--'.

    ``distributed`` numbers the rows without gathering them in one task, for
    totals whose key space is not known to be small.
    """
    keys = keys or LEADERBOARD_KEYS
    shown = totals.select(
        *[(default_blank(k) if k == "country" else F.coalesce(k, F.lit("--"))).alias(k) for k in keys],
        F.coalesce(F.col("mentions"), F.lit(0)).cast("long").alias("mentions"),
    )
    order = [F.col("mentions").desc(), *[F.col(k).asc() for k in keys]]
    return rank_all(shown, order, distributed).select("rank", *keys, "mentions")


def leaderboard(posts: DataFrame, vocab: Vocabulary, distributed: bool = True) -> DataFrame:
    """The batch leaderboard: ``rank, team, country, mentions``."""
    return rank_mentions(mention_counts(enrich_posts(posts, vocab)), distributed=distributed)


def _team_list(df: DataFrame, vocab: Vocabulary, text: str) -> DataFrame:
    """Add ``_teams``: the team of every vocabulary hashtag occurrence, in order."""
    return df.withColumn("_teams", F.transform(vocab.all_tags(text), vocab.team_of))


def all_tag_counts(posts: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """Per team: every ``occurrences``, ``posts`` holding it, and ``first`` (leftmost) posts.

    Each post explodes into its distinct teams only (a handful), carrying its
    occurrence count and whether the team came first, so a single partial
    aggregation gives all three figures. Untagged posts explode into nothing;
    there is deliberately no filter on the match, which Spark would push down
    as a second evaluation of the regex.
    """
    listed = _team_list(posts.select(text), vocab, text)
    per_team = listed.select(
        F.explode(
            F.transform(
                F.array_distinct("_teams"),
                lambda t: F.struct(
                    t.alias("team"),
                    F.size(F.filter("_teams", lambda x: x == t)).alias("n"),
                    (t == F.element_at("_teams", 1)).alias("is_first"),
                ),
            )
        ).alias("m")
    ).select("m.*")
    return per_team.groupBy("team").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.col("is_first").cast("long")).cast("long").alias("first"),
    )


def team_cooccurrence(posts: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """Posts naming both teams of an unordered pair: ``team_a < team_b``, ``posts``.

    Pairs are formed only inside one post, from its own short sorted set of
    teams; posts naming one team emit nothing.
    """
    listed = _team_list(posts.select(text), vocab, text).select(
        F.array_sort(F.array_distinct("_teams")).alias("s")
    )
    pairs = listed.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(
                        F.slice("s", i + 2, F.size("s")),
                        lambda b: F.struct(a.alias("team_a"), b.alias("team_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    return pairs.groupBy("team_a", "team_b").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_frequencies(posts: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """Every hashtag, lowercased: ``hashtag, count, posts, in_vocabulary``."""
    listed = posts.select(any_hashtags(text).alias("h"))
    per_tag = listed.select(
        F.explode(
            F.transform(
                F.array_distinct("h"),
                lambda t: F.struct(t.alias("hashtag"), F.size(F.filter("h", lambda x: x == t)).alias("n")),
            )
        ).alias("m")
    ).select("m.*")
    counted = per_tag.groupBy("hashtag").agg(
        F.sum("n").cast("long").alias("count"), F.count(F.lit(1)).alias("posts")
    )
    return counted.withColumn("in_vocabulary", vocab.is_vocabulary_tag("hashtag"))


def tag_case_variants(posts: DataFrame, vocab: Vocabulary, text: str = "text") -> DataFrame:
    """How each team's matched hashtag is written: ``team, written, posts, exact_case``."""
    enriched = lookup_team(tagged_posts(posts.select(text), vocab, text), vocab)
    counted = enriched.groupBy("team", F.col("matched_hashtag").alias("written")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    return counted.withColumn("exact_case", vocab.exact_form("written"))


def mention_counts_by_join(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """:func:`mention_counts` of raw posts through a join with a ``tag, team`` table.

    Equal posts are counted first, so a text repeated by many posts is matched
    once and carries its count through the join.
    """
    counted = posts.groupBy("text", "country").agg(F.count(F.lit(1)).alias("_n"))
    hashtags = F.regexp_extract_all("text", F.lit(ANY_HASHTAG), 0)
    found = counted.select("text", "country", "_n", F.posexplode(hashtags).alias("_pos", "_tag"))
    tags = vocabulary.select(F.concat(F.lit("#"), F.lower("tag")).alias("_key"), "team")
    hits = found.join(tags, F.lower("_tag") == F.col("_key"))
    first = hits.groupBy("text", "country", "_n").agg(F.min_by("team", "_pos").alias("team"))
    return default_country(first).groupBy(*LEADERBOARD_KEYS).agg(F.sum("_n").alias("mentions"))
