"""Column expressions over post rows: grouping keys, timestamps and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# The fixed five-column post record, every field nullable.
POST_SCHEMA = StructType(
    [
        StructField("id", IntegerType(), True),
        StructField("timestamp", StringType(), True),
        StructField("user", StringType(), True),
        StructField("text", StringType(), True),
        StructField("country", StringType(), True),
    ]
)
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# Placeholder for a missing country so that it can serve as a grouping key.
BLANK_KEY = "--"

# ISO-8601 post time: date, 'T', time, optional 1-6 digit fraction, then 'Z' or +-HH:MM.
ISO_POST_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# An integer field: optional sign and ASCII digits only.
INT_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_blank(value: Column | str, default: str = BLANK_KEY) -> Column:
    """Null or empty string becomes ``default``; anything else (even ' ') is kept."""
    return F.coalesce(F.nullif(_col(value), F.lit("")), F.lit(default))


def parse_post_time(value: Column | str) -> Column:
    """The instant a post-time string names, or null when it is not a valid time.

    The shape is checked with a regex first; the strict datetime parser then
    rejects impossible calendar values (June 31st, hour 25). The explicit
    offset makes the instant independent of the session time zone.
    """
    v = _col(value)
    zulu = F.regexp_replace(v, "Z$", "+00:00")
    parsed = F.try_to_timestamp(zulu, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return F.when(v.rlike(ISO_POST_TIME), parsed)


def utc_micros_of_local(ntz: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC wall time."""
    text = F.date_format(_col(ntz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.unix_micros(F.to_timestamp(F.concat(text, F.lit("+00:00")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))


def parse_int32(value: Column | str) -> Column:
    """A 32-bit int when the text is an optional sign and digits that fit, else null."""
    v = _col(value)
    return F.when(v.rlike(INT_TEXT), v.try_cast("int"))


def post_time_micros(value: Column | str) -> Column:
    """Epoch microseconds of a valid post time, or null."""
    return F.unix_micros(parse_post_time(value))


def valid_post_times(value: Column | str) -> Column:
    """A generator input: one epoch-microsecond value for a valid post time, none otherwise.

    Used with ``explode`` so that rows without a valid time are dropped by
    the generator itself: a filter on a projected parse would be pushed down
    as a second copy of the parse.
    """
    return F.filter(F.array(post_time_micros(value)), lambda t: t.isNotNull())
