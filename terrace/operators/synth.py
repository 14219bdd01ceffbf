"""Seeded synthetic posts, generated as a map-only Spark job.

Every random draw of a row comes from the MD5 digest of ``seed:salt:id``: the
first 8 hex digits read as an unsigned 32-bit integer, divided by 2^32. A row
therefore depends only on its id, the seed and the base time, never on how
the id range is partitioned, and any number of executors can generate their
share of a very large table independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tone weights of the producer: praise, criticism, neutral.
TONE_WEIGHTS = (("praise", 0.55), ("criticism", 0.15), ("neutral", 0.30))

# User numbers appended to a handle stem, inclusive.
USER_NUMBER_MIN, USER_NUMBER_MAX = 10, 9999

# Posts are written up to one hour (inclusive, in milliseconds) before the base time.
MAX_OFFSET_MS = 3_600_000

MS_PER_DAY = 86_400_000


@dataclass(frozen=True)
class PostMaterials:
    """The small lists posts are made from, as plan constants."""

    teams: tuple[str, ...]
    tags: tuple[str, ...]
    countries: tuple[str, ...]
    templates: dict[str, tuple[tuple[int, str], ...]]
    stems: tuple[str, ...]

    @classmethod
    def from_tables(cls, teams: DataFrame, templates: DataFrame, stems: DataFrame) -> "PostMaterials":
        """Read the vocabulary, templates and handle stems , which do not grow with the posts."""
        team_rows = sorted(teams.select("team", "tag", "country").collect(), key=lambda r: r["tag"])
        tpl_rows = sorted(templates.select("template_id", "tone", "body").collect(), key=lambda r: r["template_id"])
        stem_rows = sorted(r["stem"] for r in stems.select("stem").collect())
        by_tone = {
            tone: tuple((r["template_id"], r["body"]) for r in tpl_rows if r["tone"] == tone)
            for tone, _ in TONE_WEIGHTS
        }
        if not team_rows or not stem_rows or any(len(v) == 0 for v in by_tone.values()):
            raise ValueError("every list, and every tone, needs at least one entry")
        return cls(
            teams=tuple(r["team"] for r in team_rows),
            tags=tuple(r["tag"] for r in team_rows),
            countries=tuple(r["country"] for r in team_rows),
            templates=by_tone,
            stems=tuple(stem_rows),
        )


def _uniform(seed: int, salt: str, id_col: Column) -> Column:
    """A uniform draw in [0, 1) from the MD5 of ``seed:salt:id``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(1 << 32)


def _pick(values: tuple, u: Column) -> Column:
    """The element of ``values`` at floor(u * len) (1-based ``element_at``)."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def _iso_utc(epoch_ms: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` of epoch milliseconds, independent of the session zone."""
    days = F.floor(epoch_ms / MS_PER_DAY)
    msod = epoch_ms - days * MS_PER_DAY
    date = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    return F.format_string(
        "%sT%02d:%02d:%02d.%03d000+00:00",
        date,
        (msod / 3_600_000).cast("int"),
        ((msod / 60_000).cast("long") % 60).cast("int"),
        ((msod / 1000).cast("long") % 60).cast("int"),
        (msod % 1000).cast("int"),
    )


def base_millis(base: datetime | int) -> int:
    """Epoch milliseconds of the base time (a naive datetime is read as UTC)."""
    if isinstance(base, int):
        return base
    if base.tzinfo is None:
        base = base.replace(tzinfo=timezone.utc)
    return int(base.timestamp() * 1000)


def synthesize_posts(
    spark: SparkSession,
    rows: int,
    materials: PostMaterials,
    seed: int,
    base: datetime | int,
    partitions: int | None = None,
    with_labels: bool = False,
) -> DataFrame:
    """``rows`` synthetic posts: ``id, timestamp, user, text, country`` (ids 1..rows).

    With ``with_labels`` the ``tone`` and ``template_id`` of each post are kept
    as well, for training and checking classifiers.
    """
    b_ms = base_millis(base)
    ids = spark.range(1, rows + 1, numPartitions=partitions).select(F.col("id"))
    i = F.col("id")
    u_team, u_tone, u_tpl = _uniform(seed, "team", i), _uniform(seed, "tone", i), _uniform(seed, "template", i)
    u_stem, u_num, u_off = _uniform(seed, "stem", i), _uniform(seed, "number", i), _uniform(seed, "offset", i)

    (p_name, p_w), (c_name, c_w), (n_name, _) = TONE_WEIGHTS
    tone = F.when(u_tone < p_w, F.lit(p_name)).when(u_tone < p_w + c_w, F.lit(c_name)).otherwise(F.lit(n_name))
    tpl = F.struct(F.lit(None).cast("long").alias("template_id"), F.lit(None).cast("string").alias("body"))
    chosen = None
    for name, _w in TONE_WEIGHTS:
        options = materials.templates[name]
        arr = F.array(*[F.struct(F.lit(t).cast("long").alias("template_id"), F.lit(b).alias("body")) for t, b in options])
        pick = F.element_at(arr, (F.floor(u_tpl * len(options)) + 1).cast("int"))
        chosen = F.when(tone == name, pick) if chosen is None else chosen.when(tone == name, pick)
    tpl = chosen.otherwise(tpl)

    n_teams = len(materials.teams)
    team_ix = (F.floor(u_team * n_teams) + 1).cast("int")
    team = F.element_at(F.array(*[F.lit(t) for t in materials.teams]), team_ix)
    tag = F.element_at(F.array(*[F.lit(t) for t in materials.tags]), team_ix)
    country = F.element_at(F.array(*[F.lit(c) for c in materials.countries]), team_ix)
    span = USER_NUMBER_MAX - USER_NUMBER_MIN + 1
    user = F.concat(_pick(materials.stems, u_stem), (F.floor(u_num * span) + USER_NUMBER_MIN).cast("string"))
    offset = F.floor(u_off * (MAX_OFFSET_MS + 1)).cast("long")

    drawn = ids.select(
        i.cast("int").alias("id"),
        tone.alias("tone"),
        tpl.alias("tpl"),
        team.alias("team"),
        tag.alias("tag"),
        country.alias("country"),
        user.alias("user"),
        _iso_utc(F.lit(b_ms) - offset).alias("timestamp"),
    )
    text = F.replace(F.replace(F.col("tpl.body"), F.lit("{team}"), F.col("team")), F.lit("{tag}"), F.col("tag"))
    cols = ["id", "timestamp", "user", text.alias("text"), "country"]
    if with_labels:
        cols += ["tone", F.col("tpl.template_id").alias("template_id"), "team", "tag"]
    return drawn.select(*cols)
