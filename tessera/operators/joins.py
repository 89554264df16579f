"""Join helpers."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def _bytes(name: str, kind: DataType) -> Column:
    """About what a value takes in memory: 16 bytes and the length of text or items."""
    length = F.lit(0)
    if isinstance(kind, (StringType, BinaryType)):
        length = F.octet_length(f"`{name}`")
    elif isinstance(kind, ArrayType):
        length = F.size(f"`{name}`") * 8
    return F.lit(16) + F.coalesce(length, F.lit(0)).cast("long")


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when a measurement proves ``df`` small; otherwise leave the join to a
    shuffle (where adaptive execution may still broadcast it, or split skewed keys)."""
    size = df.agg(F.sum(reduce(add, (_bytes(f.name, f.dataType) for f in df.schema)))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
