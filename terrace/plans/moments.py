"""Mentions in time: corrected and cubed counts, ranks at posting time, bursts and sittings."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.posts import post_time_micros, utc_micros_of_local, valid_post_times
from terrace.operators import mentions as M
from terrace.operators import misspelled, sessions
from terrace.operators.asof import last_before
from terrace.operators.ranking import attach_row
from terrace.plans.quality import hourly_team_mentions
from terrace.plans.rankings import KEYS, file_batches, rankings_per_batch
from terrace.plans.workspace import staged
from terrace.sources.tables import read_table, read_text_table, read_vocabulary

# How many times its usual number of mentions a team has in a burst.
BURST_RATE = 3


def corrected_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelled hashtags, the team each one means and the posts regained by counting it: ``hashtag, team, edits, posts``."""
    posts, teams = read_text_table(spark, folder, "tweets").select("text"), read_table(spark, folder, "teams")
    return misspelled.corrected_tags(posts, read_vocabulary(spark, folder), teams.select("tag", "team"))


def rank_when_posted(spark: SparkSession, folder: str) -> DataFrame:
    """Each mention with its key's rank in the ranking last published when it was posted.

    Columns: ``file_name, id, posted_at, team, country, rank``. A ranking is
    published as each listed file lands; ``rank`` is null where there was none
    yet, or none that held the key. Posts without a valid time are left out.
    """
    posts = read_text_table(spark, folder, "tweets").select("file_name", "id", "timestamp", "text", "country")
    mentions = M.enrich_posts(posts, read_vocabulary(spark, folder))
    mentions = mentions.select("file_name", "id", *KEYS, F.explode(valid_post_times("timestamp")).alias("t"))
    listing = read_table(spark, folder, "drop_files")
    published = listing.join(file_batches(listing), "file_name").select(utc_micros_of_local("modified_at").alias("t"), "batch_id")
    seen = staged(last_before(mentions, published, "t", "batch_id"), "seen_rankings")
    # The rankings hold every key after every file, many times the mentions: only the ranks that were seen are kept.
    asked = seen.select("batch_id", *KEYS).where("batch_id IS NOT NULL").distinct()
    ranks = staged(rankings_per_batch(spark, folder, asked).select("batch_id", *KEYS, "rank"), "ranks")
    seen = seen.join(ranks, ["batch_id", *KEYS], "left")
    return seen.select("file_name", "id", F.timestamp_micros("t").alias("posted_at"), *KEYS, "rank")


def posting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's runs of posts less than 30 minutes apart: ``user, started_at, ended_at, posts``."""
    posts = read_table(spark, folder, "tweets").select("user", "timestamp")
    return sessions.sessions(sessions.post_slots(posts))


def mention_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions by team, country and UTC day with every subtotal.

    ``all_teams, all_countries, all_days`` tell a subtotal from a null: a null
    ``day`` with ``all_days`` false stands for posts without a valid time.
    Mentions are counted once for the finest level, which the subtotals add up.
    """
    posts = read_text_table(spark, folder, "tweets").select("timestamp", "text", "country")
    day = F.date_from_unix_date(F.floor(post_time_micros("timestamp") / 86_400_000_000).cast("int"))
    counts = M.mention_counts(M.enrich_posts(posts, read_vocabulary(spark, folder)).withColumn("day", day), [*KEYS, "day"])
    is_all = [F.grouping(c).cast("boolean").alias(f"all_{name}") for c, name in zip([*KEYS, "day"], ("teams", "countries", "days"))]
    cube = counts.cube(*KEYS, "day").agg(*is_all, F.sum("mentions").alias("mentions"))
    # An empty table has no rows at any level, not a total of nothing.
    return cube.where("mentions IS NOT NULL")


def bursts(hours: list[int], counts: list[int], usual: float, cost: float) -> list[tuple[int, int, int, float]]:
    """``first hour, last hour, mentions, strength`` of a team's bursts.

    ``hours`` are in order and have at least one mention each. An hour in a
    burst gains ``ln 3`` a mention and loses twice the ``usual`` mentions; each
    burst costs ``cost``. The best set of bursts is followed hour by hour as the
    better of two states, outside and inside a burst.
    """
    gain, loss = math.log(BURST_RATE), (BURST_RATE - 1) * usual
    outside, found = 0.0, None
    inside, start, before = -math.inf, 0, None
    for i, (hour, n) in enumerate(zip(hours, counts)):
        goes_on = inside - loss * (hour - hours[i - 1]) if i else -math.inf
        begins = outside - cost - loss
        if begins > goes_on:
            start, before = i, found
        inside = max(begins, goes_on) + gain * n
        if inside > outside:
            outside, found = inside, (before, start, i)
    out = []
    while found:
        found, first, last = found
        mentions = sum(counts[first : last + 1])
        strength = gain * mentions - loss * (hours[last] - hours[first] + 1) - cost
        out.append((hours[first], hours[last], mentions, strength))
    return out[::-1]


def team_bursts(hourly: DataFrame) -> DataFrame:
    """``team, started_at, ended_at, mentions, strength`` from ``hour, team, mentions``; a team's hours are read in one task."""
    hourly = hourly.select("team", (F.unix_timestamp("hour") / 3600).cast("long").alias("hour"), "mentions").checkpoint()
    span = hourly.agg((F.max("hour") - F.min("hour") + 1).alias("n"))

    def of_team(rows: pd.DataFrame) -> pd.DataFrame:
        rows, n = rows.sort_values("hour"), int(rows["n"].iloc[0])
        found = bursts(rows["hour"].tolist(), rows["mentions"].tolist(), rows["mentions"].sum() / n, math.log(n))
        return pd.DataFrame([(rows["team"].iloc[0], *b) for b in found], columns=["team", "first", "last", "mentions", "strength"])

    found = attach_row(hourly, span).groupBy("team").applyInPandas(
        of_team, "team string, first long, last long, mentions long, strength double"
    )
    at = lambda hour: F.timestamp_seconds(F.col(hour) * 3600)
    return found.select("team", at("first").alias("started_at"), at("last").alias("ended_at"), "mentions", "strength")


def mention_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """When each team was suddenly talked about: start, end, mentions and strength of every burst."""
    return team_bursts(hourly_team_mentions(spark, folder))
