"""Expressions that split one raw CSV line into fields.

Each line is parsed on its own: fields split at commas outside double quotes,
a fully quoted field loses its quotes and has doubled quotes collapsed, spaces
are kept. A line whose quotes do not balance cannot be a single record (its
record spans lines or is broken) and is reported instead of parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a balanced line: it starts the line or follows a comma, and is made
# of runs of characters other than comma and quote, and of quoted segments, which
# may hold commas. Fields are found left to right in one pass; possessive
# quantifiers keep the JVM regex engine from backtracking or recursing per
# character on long lines.
FIELD = r'(?:^|(?<=,))((?:[^,"]++|"[^"]*+")*+)'

# A field that is one quoted string, inner quotes doubled.
QUOTED_FIELD = r'^"((?:[^"]++|"")*+)"\z'

# The header line the post producers write.
POST_HEADER = "id,timestamp,user,text,country"

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str, line_no: Column | str) -> Column:
    """Drop a final CR, and a byte-order mark when the line starts its file."""
    no_cr = F.regexp_replace(_col(line), r"\r\z", "")
    return F.when(
        (_col(line_no) == 1) & no_cr.startswith(BYTE_ORDER_MARK), F.substring(no_cr, 2, 1 << 30)
    ).otherwise(no_cr)


def quotes_balanced(line: Column | str) -> Column:
    """True when the line holds an even number of double quotes."""
    c = _col(line)
    return ((F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))) % 2) == 0


def raw_fields(line: Column | str) -> Column:
    """Fields of a balanced line split at commas outside quotes, still quoted; empty fields kept."""
    return F.regexp_extract_all(_col(line), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove the quotes of a fully quoted field and collapse doubled quotes."""
    inner = F.regexp_extract(field, QUOTED_FIELD, 1)
    return F.when(field.rlike(QUOTED_FIELD), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_values(line: Column | str) -> Column:
    """Unquoted field values of a balanced line."""
    return F.transform(raw_fields(line), unquote)
