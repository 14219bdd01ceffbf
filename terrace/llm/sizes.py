"""Joining to tables that are usually small, but need not be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Data that may be sent to every executor.
BROADCAST_BYTES = 24 << 20


def _bytes_of(value: Column, kind: DataType) -> Column:
    """About how much memory a value takes, whatever lists and texts it holds."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(kind, StructType):
        return sum((_bytes_of(value[f.name], f.dataType) for f in kind), F.lit(8).cast("long"))
    if isinstance(kind, ArrayType):
        if isinstance(kind.elementType, (StringType, BinaryType, StructType, ArrayType)):
            held = F.aggregate(value, F.lit(16).cast("long"), lambda total, item: total + _bytes_of(item, kind.elementType))
            return F.coalesce(held, F.lit(16))
        return 8 * F.coalesce(F.size(value), F.lit(0)).cast("long") + 16
    return F.lit(8).cast("long")


def size_in_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take."""
    rows = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(rows.alias("row")).agg(F.sum(_bytes_of(F.col("row"), df.schema))).first()[0] or 0


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Pin ``df`` and mark it for a broadcast join if it takes at most ``most`` bytes; else a join shuffles it."""
    df = df.checkpoint()
    return F.broadcast(df) if size_in_bytes(df) <= most else df
