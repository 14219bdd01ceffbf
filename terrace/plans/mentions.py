"""Batch mention jobs: tag matching, leaderboards and their breakdowns.

Posts come from the ``tweets`` table (one row per CSV record, with the
``file_name`` it arrived in) and the vocabulary from ``teams``. Every row
counts, repeated records and re-dropped files included, unless a job says it
deduplicates. Aggregations are two-level where a distinct count is needed:
first per (key, sub-key), then per key, which keeps every shuffle partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.posts import POST_COLUMNS
from terrace.operators import mentions as M
from terrace.operators.influence import influence
from terrace.operators.ranking import number_rows, rank_all, rank_within, top_k
from terrace.plans.workspace import run_folder
from terrace.sources.snapshots import committed_versions, read_latest, write_version
from terrace.sources.tables import read_table, read_text_table, read_vocabulary

POST_ROW = ["file_name", *POST_COLUMNS]


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "tweets")


def extract_first_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Leftmost whole-word vocabulary hashtag of every post: ``file_name, id, text, matched_hashtag``."""
    vocab = read_vocabulary(spark, folder)
    posts = _posts(spark, folder).select("file_name", "id", "text")
    return M.extract_tag(posts, vocab)


def tagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts holding a vocabulary hashtag, columns unchanged, plus ``matched_hashtag``."""
    vocab = read_vocabulary(spark, folder)
    return M.tagged_posts(_posts(spark, folder).select(*POST_ROW), vocab)


def untagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts naming no vocabulary hashtag (null and empty text included)."""
    vocab = read_vocabulary(spark, folder)
    return M.untagged_posts(_posts(spark, folder).select(*POST_ROW), vocab)


def default_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's ``country`` and its grouping key ``country_key`` ('--' for null or empty)."""
    posts = _posts(spark, folder).select("file_name", "id", "country")
    return M.default_country(posts, "country", out="country_key")


def lookup_team(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged posts with the team of their hashtag: ``file_name, id, matched_hashtag, team``."""
    vocab = read_vocabulary(spark, folder)
    tagged = M.tagged_posts(_posts(spark, folder).select("file_name", "id", "text"), vocab)
    return M.lookup_team(tagged, vocab).select("file_name", "id", "matched_hashtag", "team")


def enriched_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard's per-post stage: tagged posts with ``team`` and defaulted ``country``."""
    vocab = read_vocabulary(spark, folder)
    return M.enrich_posts(_posts(spark, folder).select(*POST_ROW), vocab)


def _enriched(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Tagged posts with team and country key."""
    posts = _posts(spark, folder).select(*sorted({"text", "country"} | set(cols)))
    return M.enrich_posts(posts, read_vocabulary(spark, folder))


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per team and post country: ``team, country, mentions``."""
    return M.mention_counts(_enriched(spark, folder))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The batch leaderboard over every post: ``rank, team, country, mentions``."""
    return M.rank_mentions(M.mention_counts(_enriched(spark, folder)), distributed=True)


def leaderboard_by_join(spark: SparkSession, folder: str) -> DataFrame:
    """The batch leaderboard through the join-based matcher: ``rank, team, country, mentions``.

    The vocabulary is joined as a table instead of being written into the plan.
    The result equals :func:`leaderboard`.
    """
    posts = _posts(spark, folder).select("text", "country")
    return M.rank_mentions(M.mention_counts_by_join(posts, read_table(spark, folder, "teams")), distributed=True)


def team_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Teams by all mentions: ``rank, team, mentions, countries`` (distinct post countries)."""
    per_key = M.mention_counts(_enriched(spark, folder))
    per_team = per_key.groupBy("team").agg(
        F.sum("mentions").cast("long").alias("mentions"), F.count(F.lit(1)).alias("countries")
    )
    ranked = rank_all(per_team, [F.col("mentions").desc(), F.col("team").asc()])
    return ranked.select("rank", "team", "mentions", "countries")


def country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Post countries by tagged posts sent: ``rank, country, mentions, teams``."""
    per_key = M.mention_counts(_enriched(spark, folder))
    per_country = per_key.groupBy("country").agg(
        F.sum("mentions").cast("long").alias("mentions"), F.count(F.lit(1)).alias("teams")
    )
    ranked = rank_all(per_country, [F.col("mentions").desc(), F.col("country").asc()], distributed=True)
    return ranked.select("rank", "country", "mentions", "teams")


def all_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every vocabulary hashtag occurrence: ``team, occurrences, posts, first``."""
    return M.all_tag_counts(_posts(spark, folder), read_vocabulary(spark, folder))


def hashtag_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag, in or out of the vocabulary: ``hashtag, count, posts, in_vocabulary``."""
    return M.hashtag_frequencies(_posts(spark, folder), read_vocabulary(spark, folder))


def team_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Posts tagging both teams of a pair: ``team_a, team_b, posts``."""
    return M.team_cooccurrence(_posts(spark, folder), read_vocabulary(spark, folder))


def tag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Written forms of each team's matched hashtag: ``team, written, posts, exact_case``."""
    return M.tag_case_variants(_posts(spark, folder), read_vocabulary(spark, folder))


def batch_mention_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions each dropped file adds: ``file_name, team, country, mentions``."""
    return M.mention_counts(_enriched(spark, folder, "file_name"), ["file_name", "team", "country"])


def top_posters(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest accounts: ``rank, user, posts, tagged``."""
    vocab = read_vocabulary(spark, folder)
    posts = _posts(spark, folder).select("user", "text").where(F.col("user").isNotNull())
    per_user = posts.groupBy("user").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(vocab.has_tag("text").cast("long")).cast("long").alias("tagged"),
    )
    return top_k(per_user, k, [F.col("posts").desc(), F.col("user").asc()]).select(
        "rank", "user", "posts", "tagged"
    )


def top_teams_per_country(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each post country's ``k`` most mentioned teams: ``country, rank, team, mentions``."""
    per_key = M.mention_counts(_enriched(spark, folder))
    top = rank_within(per_key, ["country"], [F.col("mentions").desc(), F.col("team").asc()], k)
    return top.select("country", "rank", "team", "mentions")


def influential_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """All accounts that tag teams, ranked by influence: ``rank, user, score, teams, mentions``.

    An account counts for more the more it adds to teams that influential
    accounts tag too. Ties in the score go to the smaller name.
    """
    enriched = _enriched(spark, folder, "user").where(F.col("user").isNotNull())
    scored = influence(M.mention_counts(enriched, ["user", "team"]))
    return number_rows(scored, [F.col("score").desc(), F.col("user").asc()]).select("rank", "user", "score", "teams", "mentions")


def user_team_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's most tagged team: ``user, team, mentions, tagged_posts``.

    Ties go to the smallest team name: the minimum of (-count, team).
    """
    enriched = _enriched(spark, folder, "user").where(F.col("user").isNotNull())
    per_pair = enriched.groupBy("user", "team").agg(F.count(F.lit(1)).alias("n"))
    best = per_pair.groupBy("user").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("team"))).alias("best"),
        F.sum("n").cast("long").alias("tagged_posts"),
    )
    return best.select(
        "user",
        F.col("best.team").alias("team"),
        (-F.col("best.neg")).cast("long").alias("mentions"),
        "tagged_posts",
    )


def approx_distinct_users_per_team(spark: SparkSession, folder: str, lg_entries: int = 14) -> DataFrame:
    """Estimated distinct accounts tagging each team, from theta sketches: ``team, users``.

    A sketch per team holds at most 2^``lg_entries`` hashes, exact below that
    many accounts and within about 0.8 % above it; sketches merge across
    tasks, so a team with a third of all posts is summarized in every task
    before the shuffle.
    """
    enriched = _enriched(spark, folder, "user")
    # A sketch takes no empty strings, but an empty name is a name.
    sketch = F.theta_sketch_agg(F.concat(F.lit("u"), "user"), lg_entries)
    return enriched.groupBy("team").agg(F.theta_sketch_estimate(sketch).cast("double").alias("users"))


def distinct_post_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard counting each distinct post once: ``rank, team, country, mentions``.

    A post is its five fields, wherever it was dropped.
    """
    posts = _posts(spark, folder).select(*POST_COLUMNS)
    return M.rank_mentions(M.distinct_mention_counts(posts, read_vocabulary(spark, folder)), distributed=True)


def rank_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Number the saved totals as they are: ``rank, team, country, mentions``."""
    return M.rank_mentions(read_table(spark, folder, "standings_snapshot"), distributed=True)


def merged_standings(snapshot: DataFrame, posts: DataFrame, vocab) -> DataFrame:
    """Saved totals plus the posts' mention counts, null keys equal: ``team, country, mentions``."""
    return M.merge_counts(snapshot, M.mention_counts(M.enrich_posts(posts, vocab)))


def merge_standings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the posts' counts into the saved totals and commit them as a new version.

    The saved totals are the latest version at ``out``, so totals add up from
    run to run; the first run starts from the table ``standings_snapshot``.
    The merged totals are written as one new version of the table at ``out``
    (a fresh folder under the shared checkpoint dir by default) and returned
    from there.
    """
    vocab = read_vocabulary(spark, folder)
    posts = _posts(spark, folder).select("text", "country")
    root = out or run_folder(spark, "standings")
    saved = committed_versions(spark, root)
    snapshot = read_latest(spark, root) if saved else read_table(spark, folder, "standings_snapshot")
    write_version(merged_standings(snapshot, posts, vocab), root)
    return read_latest(spark, root)


def compacted_standings(snapshot: DataFrame, vocab) -> DataFrame:
    """Merge snapshot rows sharing a key: ``team, country, mentions, saved_rows, known``."""
    merged = snapshot.groupBy("team", "country").agg(
        F.sum("mentions").cast("long").alias("mentions"), F.count(F.lit(1)).alias("saved_rows")
    )
    known = F.coalesce(F.col("team").isin(list(vocab.teams)), F.lit(False))
    return merged.withColumn("known", known)


def compact_standings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repair the saved totals and commit them as the new snapshot version."""
    vocab = read_vocabulary(spark, folder)
    snapshot = read_table(spark, folder, "standings_snapshot")
    root = out or run_folder(spark, "standings")
    write_version(compacted_standings(snapshot, vocab), root)
    return read_latest(spark, root)
