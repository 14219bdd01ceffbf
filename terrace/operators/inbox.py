"""Raw CSV lines of dropped files: typed post records and a quarantine.

Input is a table of physical lines ``(file_name, line_no, line)``, as a
producer's files arrive line by line. Each line is parsed on its own with
built-in expressions (no per-row Python): a final CR and a leading byte-order
mark are removed, blank and header lines are skipped, and lines whose quotes
do not balance are set aside, since their record is broken or spans lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.functions import csvline as C
from terrace.functions.posts import INT_TEXT, POST_COLUMNS, parse_int32
from terrace.operators.running import running_sum

FIELD_COUNT = len(POST_COLUMNS)


def classify_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Add ``_clean`` (stripped line), ``_kind`` (blank, header, record) and ``_balanced``."""
    clean = C.strip_line(line, line_no)
    return (
        lines.withColumn("_clean", clean)
        .withColumn(
            "_kind",
            F.when(F.col("_clean") == "", F.lit("blank"))
            .when(F.col("_clean") == C.POST_HEADER, F.lit("header"))
            .otherwise(F.lit("record")),
        )
        .withColumn("_balanced", C.quotes_balanced("_clean"))
    )


def parse_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed post records of all parseable lines.

    Fields map in order to ``id, timestamp, user, text, country``; missing
    fields are null, extra ones dropped, empty ones null. ``id`` is an INT when
    the field is an optional sign and digits fitting 32 bits, else null (the
    row still counts).
    """
    keep = keep if keep is not None else ["file_name", "line_no"]
    rec = classify_lines(lines).where((F.col("_kind") == "record") & F.col("_balanced"))
    rec = rec.withColumn("_f", C.field_values("_clean"))
    fields = [F.nullif(F.get(F.col("_f"), i), F.lit("")) for i in range(FIELD_COUNT)]
    return rec.select(
        *keep,
        parse_int32(fields[0]).alias("id"),
        *[fields[i].alias(POST_COLUMNS[i]) for i in range(1, FIELD_COUNT)],
    )


def quarantine(lines: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """Record lines that do not parse cleanly, with ``reasons`` in a fixed order.

    ``unbalanced_quotes`` stands alone; otherwise ``missing_fields`` (< 5),
    ``extra_fields`` (> 5) and ``bad_id`` (first field neither empty nor a
    32-bit integer) are listed as they apply. ``line`` is the raw value.
    """
    keep = keep if keep is not None else ["file_name", "line_no"]
    rec = classify_lines(lines).where(F.col("_kind") == "record")
    values = C.field_values("_clean")
    first = F.get(values, 0)
    n = F.size(values)
    bad_id = (F.length(first) > 0) & (~first.rlike(INT_TEXT) | first.try_cast("int").isNull())
    reasons = F.when(~F.col("_balanced"), F.array(F.lit("unbalanced_quotes"))).otherwise(
        F.filter(
            F.array(
                F.when(n < FIELD_COUNT, F.lit("missing_fields")),
                F.when(n > FIELD_COUNT, F.lit("extra_fields")),
                F.when(bad_id, F.lit("bad_id")),
            ),
            lambda r: r.isNotNull(),
        )
    )
    out = rec.select(*keep, F.col(line).alias("line"), reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


def join_lines(lines: DataFrame) -> DataFrame:
    """Whole CSV records, which may run over several lines: ``file_name, line_no, record``.

    A record ends with the first line that makes its double quotes even in
    number, and ``line_no`` is its first line. ``record`` is null for one left
    open at the end of its file, whose lines are not gathered. Only lines of
    records that span several are grouped; all others are records as they are.
    """
    clean = lines.select("file_name", F.col("line_no").cast("long").alias("line_no"), C.strip_line("line", "line_no").alias("line"))
    marked = clean.withColumn("_odd", (~C.quotes_balanced("line")).cast("long"))
    marked = running_sum(marked, ["file_name"], "line_no", "_odd", "_quotes")
    # A record starts where the lines before hold an even number of quotes.
    marked = marked.withColumn("_starts", ((F.col("_quotes") - F.col("_odd")) % 2 == 0).cast("long"))
    in_file = marked.groupBy("file_name").agg(F.sum("_odd").alias("_all_quotes"))
    marked = marked.join(in_file, "file_name")
    left_open = (F.col("_quotes") % 2 == 1) & (F.col("_quotes") == F.col("_all_quotes"))
    alone = (F.col("_starts") == 1) & ((F.col("_odd") == 0) | left_open)
    single = marked.where(alone).select("file_name", "line_no", F.when(~left_open, F.col("line")).alias("record"))
    several = marked.where(~left_open & ((F.col("_starts") == 0) | (F.col("_odd") == 1)))
    several = running_sum(several, ["file_name"], "line_no", "_starts", "_record")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = several.groupBy("file_name", "_record").agg(parts.alias("_parts"))
    return single.unionByName(
        joined.select("file_name", F.col("_parts")[0]["line_no"].alias("line_no"), F.array_join("_parts.line", "\n").alias("record"))
    )


def split_records(records: DataFrame) -> DataFrame:
    """Fields of whole CSV records: ``file_name, line_no, fields``; null for a record left open.

    Empty lines between records and header records are skipped.
    """
    fields = records.select("file_name", "line_no", "record", C.field_values("record").alias("fields"))
    header = F.array(*[F.lit(c) for c in POST_COLUMNS])
    kept = F.col("record").isNull() | ((F.col("record") != "") & (F.col("fields") != header))
    return fields.where(kept).select("file_name", "line_no", "fields")
