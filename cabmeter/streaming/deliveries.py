"""Each record of a stream once, however often the topic delivers it.

``dropDuplicates`` keeps a state row for every record ever seen, and each new
record costs more as they pile up. Here the records of a topic partition share
state by ranges of offsets, one bit a record, so a micro-batch reads and writes
a few kilobytes for each range that it touches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

RANGE = 1 << 16  # offsets that share a state row
TOGETHER = 1 << 19  # records that a task sorts by range at a time
RANGES = "topic_partition int, offsets long, records binary"


def _to_bytes(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _by_range(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of ``batches``, a row for each range of offsets."""
    table = pa.Table.from_batches(batches)
    partition, offsets = (table[c].to_numpy() for c in ("topic_partition", "topic_offset"))
    offsets = offsets // RANGE
    order = np.lexsort((offsets, partition))
    partition, offsets, table = partition[order], offsets[order], table.take(pa.array(order))
    starts = np.flatnonzero(np.r_[True, (np.diff(partition) != 0) | (np.diff(offsets) != 0)])
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
        yield pa.RecordBatch.from_pydict({
            "topic_partition": pa.array([partition[start]], pa.int32()), "offsets": pa.array([offsets[start]], pa.int64()),
            "records": pa.array([_to_bytes(table.slice(start, end - start))], pa.binary())})


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            held, rows = [*held, batch], rows + batch.num_rows
        if rows >= TOGETHER:
            yield from _by_range(held)
            held, rows = [], 0
    if held:
        yield from _by_range(held)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["records"]:
            yield from _from_bytes(data.as_py()).to_batches()


class FirstDeliveries(StatefulProcessor):
    """Lets the first delivery of each record of a range pass."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("delivered", "bits binary")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: object) -> Iterator[Row]:
        delivered = np.zeros(RANGE, bool)
        if self.state.exists():
            delivered = np.unpackbits(np.frombuffer(zlib.decompress(self.state.get()[0]), np.uint8)).astype(bool)
        for row in rows:
            table = _from_bytes(row["records"])
            places, first = np.unique(table["topic_offset"].to_numpy() % RANGE, return_index=True)
            new = first[~delivered[places]]
            delivered[places] = True
            if len(new):
                yield Row(records=_to_bytes(table.take(pa.array(new))))
        self.state.update((zlib.compress(np.packbits(delivered).tobytes(), 1),))

    def close(self) -> None:
        pass


def first_deliveries(records: DataFrame) -> DataFrame:
    """The rows of a stream without repeated deliveries, across micro-batches and restarts.

    ``records`` has ``topic_partition`` and ``topic_offset``. Select the columns needed before.
    """
    new = records.mapInArrow(_ranges, RANGES).groupBy("topic_partition", "offsets").transformWithState(
        statefulProcessor=FirstDeliveries(), outputStructType="records binary", outputMode="Append", timeMode="None")
    return new.mapInArrow(_records, records.schema)
