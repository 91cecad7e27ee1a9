"""Dashboard metrics kept live: values per 2 s tick, carried on in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cabmeter.operators.gauges import GAUGE_ROWS

REPORT_EVERY_MS = 2000
ORDER = ["consumed_ms", "topic_partition", "topic_offset"]
VALUES = "throughput long, turnover double, latency_processed double, latency_consumed double, board string"
RECORD = f"metric string, consumed_ms long, topic_partition int, topic_offset long, {VALUES}"
TICK = f"metric string, tick_ms long, {VALUES}"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


TickRow = Row(*_names(TICK))


def tick_tails(records: DataFrame, rows: int = GAUGE_ROWS) -> DataFrame:
    """Of each metric and tick, the last ``rows`` records of every input partition.

    No other record can change what a tick shows, so this keeps a large
    micro-batch from being sent whole to the one task that carries a metric on.
    """
    def tails(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.select(["metric", *ORDER]).to_pandas().sort_values(ORDER).drop_duplicates()
            last = places.groupby(["metric", places["consumed_ms"] // REPORT_EVERY_MS]).tail(rows)
            yield batch.take(pa.array(last.index))

    return records.select(*_names(RECORD)).mapInArrow(tails, RECORD)


class TickValues(StatefulProcessor):
    """What each tick of a metric shows, from its first record on.

    Counts and sums show the largest of the last ``GAUGE_ROWS`` records, at least
    0; other values those of the last record. Ticks without records repeat the
    one before. A tick that later records change is put out again. The state
    holds the last record's place in the order, the last counts and sums, and
    what is shown. Records at or before that place are repeated deliveries.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "shown", f"place array<long>, counts array<long>, sums array<double>, tick_ms long, {VALUES}")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: object) -> Iterator[Row]:
        place, counts, sums, tick, shown = [], [], [], None, ()
        if self.state.exists():
            place, counts, sums, tick, *shown = self.state.get()
        new = {tuple(row[name] for name in ORDER): row for row in rows}
        late = sorted(order for order in new if list(order) > list(place))
        for number, orders in groupby(late, lambda order: order[0] // REPORT_EVERY_MS):
            here = [new[order] for order in orders]
            end = (number + 1) * REPORT_EVERY_MS
            for between in range(tick + REPORT_EVERY_MS, end, REPORT_EVERY_MS) if tick else ():
                yield TickRow(key[0], between, *shown)
            counts = [*counts, *(r["throughput"] for r in here if r["throughput"] is not None)][-GAUGE_ROWS:]
            sums = [*sums, *(r["turnover"] for r in here if r["turnover"] is not None)][-GAUGE_ROWS:]
            tick, last = end, here[-1]
            shown = (max(0, *counts) if counts else None, max(0.0, *sums) if sums else None,
                     last["latency_processed"], last["latency_consumed"], last["board"])
            yield TickRow(key[0], tick, *shown)
        if late:
            self.state.update((list(late[-1]), counts, sums, tick, *shown))

    def close(self) -> None:
        pass


def live_ticks(records: DataFrame) -> DataFrame:
    """The ticks of each metric that new ``records`` add or change.

    ``records`` is a stream of ``RECORD`` rows, each micro-batch later than the one before.
    """
    return tick_tails(records).groupBy("metric").transformWithState(
        statefulProcessor=TickValues(), outputStructType=TICK, outputMode="Update", timeMode="None")

