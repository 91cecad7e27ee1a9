"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.session import checkpoint_root

# A table below this size may be sent to every executor.
BROADCAST_BYTES = 8 << 20


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder ``spark.checkpoint.dir`` and cut its lineage.

    Later reads come from that folder, so a lost executor costs no recomputation
    and several passes see the same rows in the same partitions.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """``df`` marked for broadcast if its measured size allows, else unchanged.

    ``df`` should be cut first, as this counts its rows. ``row_bytes`` is the
    size of a row. Beyond the limit Spark joins by a shuffle.
    """
    size = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def map_columns(df: DataFrame, columns: list[Column], schema: str,
                fn: Callable[..., dict[str, object]]) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of ``columns``; it gets the columns as lists
    and returns the output columns by name, in the order of ``schema``."""
    inner = df.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(fn(*[c.to_pylist() for c in batch.columns]))

    return inner.mapInArrow(run, schema)
