"""Jobs over the raw CSV lines of the second producer's dropped files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrace.operators import inbox as IB
from terrace.operators import mentions as M
from terrace.plans.workspace import run_folder
from terrace.sources.tables import read_text_table, read_vocabulary


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "inbox_lines")


def parse_inbox_csv(spark: SparkSession, folder: str, quarantine_out: str | None = None) -> DataFrame:
    """Typed records: ``file_name, line_no, id, timestamp, user, text, country``.

    Fields map onto the fixed post schema; nothing is inferred. Malformed
    lines go, with their file name and line number, to a quarantine table at
    ``quarantine_out`` (a fresh folder under the shared checkpoint dir by
    default).
    """
    lines = _lines(spark, folder)
    IB.quarantine(lines).write.parquet(quarantine_out or run_folder(spark, "inbox_quarantine"))
    return IB.parse_records(lines)


def inbox_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines that do not parse cleanly: ``file_name, line_no, line, reasons``."""
    return IB.quarantine(_lines(spark, folder))


def inbox_leaderboard(spark: SparkSession, folder: str, quarantine_out: str | None = None) -> DataFrame:
    """Leaderboard over the parsed inbox records: ``rank, team, country, mentions``.

    Malformed lines are written to a quarantine table at ``quarantine_out`` (a
    fresh folder under the shared checkpoint dir by default).
    """
    lines = _lines(spark, folder)
    IB.quarantine(lines).write.parquet(quarantine_out or run_folder(spark, "inbox_quarantine"))
    vocab = read_vocabulary(spark, folder)
    records = IB.parse_records(lines, keep=[]).select("text", "country")
    return M.rank_mentions(M.mention_counts(M.enrich_posts(records, vocab)), distributed=True)

