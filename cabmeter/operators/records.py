"""Record-level operators: removing repeated deliveries.

A topic may deliver the same record (same partition and offset, same content)
more than once. Copies are identical, so which one is kept does not matter.
Deduplication is an aggregate on the record key: Spark combines copies map-side
before the shuffle, so even a record delivered millions of times costs one row
per map task. Callers project the narrow columns they need *before* calling it,
which keeps the shuffle small (the raw value text is rarely needed downstream).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ("topic_partition", "topic_offset")


def distinct_records(df: DataFrame, key: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """One row per record key."""
    return df.dropDuplicates(list(key))


def distinct_with_deliveries(df: DataFrame, key: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """One row per record key with ``delivered``, the number of times it occurred."""
    others = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(*[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("delivered"))
            .select(*df.columns, "delivered"))
