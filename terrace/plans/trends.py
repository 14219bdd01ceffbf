"""What the totals hide: teams on the rise, and posts that name a team without its hashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.functions.tags import names_pattern
from terrace.operators import mentions as M
from terrace.operators.ranking import rank_within
from terrace.plans.quality import hourly_team_mentions
from terrace.sources.tables import read_table, read_text_table, read_vocabulary

USUAL_HOURS = 24
SAMPLE_POSTS = 100


def rising_teams(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Each hour's ``k`` teams furthest above their usual level, from ``hour, team, mentions``.

    Columns: ``hour, rank, team, mentions, usual``; ``usual`` is the hourly
    mean of the 24 hours before. Order is decided on whole numbers, so equal
    rises are true ties and go by team.
    """
    seconds = F.unix_timestamp("hour")
    day_before = Window.partitionBy("team").orderBy(seconds).rangeBetween(-USUAL_HOURS * 3600, -1)
    levels = hourly.withColumn("_before", F.coalesce(F.sum("mentions").over(day_before), F.lit(0)))
    levels = levels.withColumn("_rise", USUAL_HOURS * F.col("mentions") - F.col("_before")).where("_rise > 0")
    top = rank_within(levels, ["hour"], [F.col("_rise").desc(), F.col("team").asc()], k)
    return top.select("hour", "rank", "team", "mentions", (F.col("_before") / USUAL_HOURS).alias("usual"))


def trending_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The ten teams rising most in every hour: ``hour, rank, team, mentions, usual``."""
    return rising_teams(hourly_team_mentions(spark, folder))


def missed_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Posts naming each team in words, and those of them without any team's hashtag: ``team, named, missed``."""
    vocab = read_vocabulary(spark, folder)
    names = F.array_distinct(F.regexp_extract_all("text", F.lit(names_pattern(vocab.teams)), F.lit(1)))
    naming = read_text_table(spark, folder, "tweets").select(F.explode(names).alias("team"), "text")
    counts = naming.groupBy("team").agg(
        F.count(F.lit(1)).alias("named"), F.count_if(~vocab.has_tag("text")).alias("missed")
    )
    return read_table(spark, folder, "teams").select("team").join(counts, "team", "left").fillna(0, ["named", "missed"])


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """100 posts of each team for people to read, the same ones on every run: ``team, place, id, timestamp, user, text, country``.

    Posts are taken in the order of a hash of their fields, so each distinct
    post has the same chance, however often it is repeated. Every task keeps
    100 distinct posts a team at most before anything is shuffled, and samples
    of two tables can be merged by the same rule. Teams with fewer posts show all.
    """
    posts = M.enrich_posts(read_text_table(spark, folder, "tweets").withColumn("_shown", F.col("country")), read_vocabulary(spark, folder))
    fields = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("~")) for c in ("id", "timestamp", "user", "text", "_shown")])
    row = ["team", "id", "timestamp", "user", "text", F.col("_shown").alias("country")]
    hashed = posts.select(*row, F.md5(fields).alias("_hash"))
    # Copies of a post share its hash and so its place: none takes the place of another post.
    place = F.dense_rank().over(Window.partitionBy("team").orderBy("_hash"))
    sample = hashed.withColumn("place", place).where(F.col("place") <= SAMPLE_POSTS).dropDuplicates(["team", "_hash"])
    return sample.select("team", "place", "id", "timestamp", "user", "text", "country")
