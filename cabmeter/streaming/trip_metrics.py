"""The four dashboard metrics of the trip topic, kept live in Spark's state store.

Each micro-batch must be later by record time than the one before. Records are
first brought together by minute, where repeated deliveries go and each metric
is summed up. Routes are then counted in groups by pickup zone. The task that
carries a metric on gets few rows: sums for each commit, the best routes of each
group and tick, and of the latency sample what each place of the sampled record
among a hundred would show.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from cabmeter.operators import trips
from cabmeter.operators.windows import COMMIT_MS, SLIDE_SECONDS, WINDOW_SECONDS
from cabmeter.schema import AMOUNT_SUM

TICK_MS = 2000
SAMPLED = 100  # one record in so many
KEPT_TICKS = 1800  # by how many ticks the consumer's clock may lag behind the order of the records
NONE = -(1 << 63)
MINUTE_US = 60_000_000
ROUTE = ["pickup_id", "dropoff_id"]
ROUTE_PARTS = 32  # groups of pickup zones whose routes are counted apart
NUMBERS = ["time_us", "topic_partition", "topic_offset", "consumed_ms", "processed_ms", "produced_ms", "valid", *ROUTE, "cents"]

_WINDOW_COMMITS = WINDOW_SECONDS * 1000 // COMMIT_MS
_PANES = WINDOW_SECONDS // SLIDE_SECONDS

Ticks = dict[int, tuple]


def _end(ms: int, every: int) -> int:
    return (ms // every + 1) * every


def _from(ticks: Ticks, first: int | None, until: int) -> Iterator[tuple[int, tuple]]:
    """Each tick from ``first`` until ``until``, those without values of their own repeating the one before."""
    own = sorted(ticks)
    for tick, following in zip(own, [*own[1:], until + TICK_MS]):
        if first is None or following > first:
            yield from ((t, ticks[tick]) for t in range(tick, following, TICK_MS))


def gauge_ticks(state: dict | None, sums: np.ndarray) -> tuple[dict, Iterator[tuple[int, tuple]]]:
    """The largest of the last 11 window updates at each tick's end, from ``(commit, sum)`` rows.

    A commit updates the ten windows that hold it. With the last update of the
    commit before, these are the last 11.
    """
    state = state or {"commits": {}, "ticks": {}}
    commits, changed = dict(state["commits"]), set()
    for commit, value in sums.tolist():
        commits[commit] = commits.get(commit, 0) + value
        changed.add(commit)
    ticks, order = dict(state["ticks"]), sorted(commits)
    pane = {commit: (commit - COMMIT_MS) // (SLIDE_SECONDS * 1000) for commit in order}
    newest = None
    for i, commit in enumerate(order):
        by_pane = [0] * _PANES
        for other in order[max(0, i - _WINDOW_COMMITS + 1):i + 1]:
            if pane[commit] - pane[other] < _PANES:
                by_pane[pane[commit] - pane[other]] += commits[other]
        windows = np.cumsum(by_pane).tolist()
        if commit in changed:
            ticks[_end(commit, TICK_MS)] = (max(0, *windows, newest if newest is not None else 0),)
        newest = windows[0]
    last = max(ticks)
    # Two commits more than a window has, for the last update before it.
    kept = {commit: commits[commit] for commit in order[-_WINDOW_COMMITS - 2:]}
    return {"commits": kept, "ticks": {last: ticks[last]}}, _from(ticks, None, last)


def latency_choices(minute: int, records: np.ndarray) -> np.ndarray:
    """What the latency sample may take from a minute's ``records``, which are in order.

    Which records are sampled depends on how many came before. So for each
    place among ``SAMPLED`` this keeps the last record of each tick of the
    consumer's clock: minute, records in the minute, place, and the consumer,
    processor and producer stamps. A row of place -1 stands for the minute itself.
    """
    table = pd.DataFrame(records, columns=["consumed", "processed", "produced"])
    table.insert(0, "place", np.arange(len(table)) % SAMPLED)
    table = table[table["consumed"] != NONE]
    last = table[~table.assign(tick=_end(table["consumed"], TICK_MS)).duplicated(["place", "tick"], keep="last")]
    rows = np.concatenate([[[-1, NONE, NONE, NONE]], last.to_numpy(np.int64)])
    return np.column_stack([np.full(len(rows), minute), np.full(len(rows), len(records)), rows])


def latency_ticks(state: dict | None, choices: np.ndarray) -> tuple[dict, Iterator[tuple[int, tuple]]]:
    """The delays of the latest sampled record of each tick of the consumer's clock, from ``latency_choices``."""
    state = state or {"seen": 0, "ticks": {}}
    seen, new = state["seen"], {}
    choices = choices[np.argsort(choices[:, 0], kind="stable")]
    for minute in np.split(choices, np.flatnonzero(np.diff(choices[:, 0])) + 1):
        sample = minute[minute[:, 2] == SAMPLED - 1 - seen % SAMPLED]
        new |= {_end(consumed, TICK_MS): (max(0.0, (consumed - processed) / 1000.0), (consumed - produced) / 1000.0)
                for consumed, processed, produced in sample[:, 3:].tolist()}
        seen += int(minute[0, 1])
    ticks = state["ticks"] | new
    kept = {tick: ticks[tick] for tick in sorted(ticks)[-KEPT_TICKS:]}
    first = min([*new, max(state["ticks"], default=min(new))]) if new else max(ticks, default=0) + TICK_MS
    return {"seen": seen, "ticks": kept}, _from(ticks, first, max(ticks, default=0))


def best_routes(totals: pd.Series | None, counts: np.ndarray) -> tuple[pd.Series, np.ndarray]:
    """The trips so far of each route, and of each tick the three most driven of the routes that it adds to.

    Rows of ``counts`` hold a tick, a route and its trips there.
    """
    table = pd.DataFrame(counts, columns=["tick", *ROUTE, "trips"]).groupby([*ROUTE, "tick"])["trips"].sum()
    so_far = table.groupby(level=ROUTE).cumsum().reset_index()
    if totals is not None:
        so_far["trips"] += totals.reindex(pd.MultiIndex.from_frame(so_far[ROUTE]), fill_value=0).to_numpy()
    newest = so_far.groupby(ROUTE)["trips"].last()
    best = so_far.sort_values(["tick", "trips", *ROUTE], ascending=[True, False, True, True]).groupby("tick").head(3)
    return newest if totals is None else newest.combine_first(totals).astype(np.int64), best[["tick", *ROUTE, "trips"]].to_numpy(np.int64)


def board_ticks(state: dict | None, counts: np.ndarray) -> tuple[dict, Iterator[tuple[int, tuple]]]:
    """The packed board of the three most driven routes before each tick's end, once there are three.

    Rows hold a tick, a route and its trips so far, from ``best_routes``: as counts only grow,
    no other route can come onto the board. Rows without trips name a commit, and boards are
    given for the ticks of the first to the last commit.
    """
    commits = counts[counts[:, 3] == 0, 0]
    state = state or {"first": _end(int(commits.min()), TICK_MS), "last": 0, "board": {}, "ticks": {}}
    board, ticks = state["board"], dict(state["ticks"])
    updates = counts[counts[:, 3] > 0]
    for tick, rows in groupby(updates[np.argsort(updates[:, 0], kind="stable")].tolist(), lambda row: row[0]):
        board = board | {(pickup, dropoff): trips for _, pickup, dropoff, trips in rows}
        board = dict(sorted(board.items(), key=lambda r: (-r[1], r[0]))[:3])
        if len(board) == 3:
            ticks[max(tick, state["first"])] = ("".join(f"{p},{d},{n};" for (p, d), n in board.items()),)
    last = max(state["last"], _end(int(commits.max()), TICK_MS)) if len(commits) else state["last"]
    kept = {max(ticks): ticks[max(ticks)]} if ticks else {}
    return {"first": state["first"], "last": last, "board": board, "ticks": kept}, _from(ticks, None, last)


# Of each metric: how it is carried on, the numbers in a row of its blocks, and the columns it fills.
METRICS: dict[str, tuple[Callable, int, tuple[str, ...]]] = {
    "throughput": (gauge_ticks, 2, ("throughput",)), "turnover": (gauge_ticks, 2, ("cents",)),
    "latency": (latency_ticks, 6, ("latency_processed", "latency_consumed")), "mostFreqDriven": (board_ticks, 4, ("board",)),
}
TICK = ["metric", "tick_ms", "throughput", "cents", "latency_processed", "latency_consumed", "board"]
TICK_SCHEMA = "metric string, tick_ms long, throughput long, cents long, latency_processed double, latency_consumed double, board string"


class LiveMetric(StatefulProcessor):
    """Carries a metric from one micro-batch to the next and puts out the ticks that it adds or changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("carried", "data binary")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: object) -> Iterator[Row]:
        carry, width, columns = METRICS[key[0]]
        numbers = np.concatenate([np.frombuffer(row["numbers"], np.int64) for row in rows]).reshape(-1, width)
        before = pickle.loads(self.state.get()[0]) if self.state.exists() else None
        after, ticks = carry(before, numbers)
        for tick, values in ticks:
            row = dict.fromkeys(TICK) | {"metric": key[0], "tick_ms": tick} | dict(zip(columns, values))
            yield Row(**row)
        self.state.update((pickle.dumps(after),))

    def close(self) -> None:
        pass


def _by_minute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of the records, a row for each minute of a batch."""
    for batch in batches:
        numbers = np.column_stack([column.to_numpy() for column in batch.columns])
        minutes = numbers[:, 0] // MINUTE_US
        order = np.argsort(minutes, kind="stable")
        starts = np.flatnonzero(np.diff(minutes[order], prepend=NONE))
        yield pa.RecordBatch.from_pydict({"minute": minutes[order][starts],
                                          "numbers": [part.tobytes() for part in np.split(numbers[order], starts[1:])] if len(starts) else pa.array([], pa.binary())})


class Minute(StatefulProcessor):
    """Sums up the new records of a minute for each metric; repeated deliveries count once.

    The state holds the last record time, as what comes later with an earlier one was there before.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("last", "time_us long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: object) -> Iterator[Row]:
        numbers = np.concatenate([np.frombuffer(row["numbers"], np.int64) for row in rows]).reshape(-1, len(NUMBERS))
        if self.state.exists():
            numbers = numbers[numbers[:, 0] > self.state.get()[0]]
        numbers = numbers[np.lexsort((numbers[:, 2], numbers[:, 1], numbers[:, 0]))]
        numbers = numbers[np.any(np.diff(numbers[:, :3], axis=0, prepend=NONE), axis=1)]
        if not len(numbers):
            return
        self.state.update((int(numbers[-1, 0]),))
        df = pd.DataFrame(numbers, columns=NUMBERS)
        ms = df["time_us"] // 1000
        commit = _end(ms, COMMIT_MS)
        routes = df[df["valid"] == 1].assign(tick=_end(ms, TICK_MS)).groupby(["tick", *ROUTE]).size().reset_index()
        ends = np.array([[c, 0, 0, 0] for c in (commit.min(), commit.max())])
        blocks = [("throughput", 0, df.groupby(commit).size().reset_index()), ("turnover", 0, df["cents"].groupby(commit).sum().reset_index()),
                  ("latency", 0, latency_choices(key[0], numbers[:, 3:6])), ("mostFreqDriven", -1, ends),
                  *(("mostFreqDriven", int(part), rows) for part, rows in routes.groupby(routes[ROUTE[0]] % ROUTE_PARTS))]
        for metric, part, block in blocks:
            yield Row(metric=metric, part=part, numbers=np.asarray(block).astype(np.int64).tobytes())

    def close(self) -> None:
        pass


class RouteTotals(StatefulProcessor):
    """Counts the routes of a group on and passes its ``best_routes``; other numbers pass as they are."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("totals", "data binary")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timer_values: object) -> Iterator[Row]:
        metric, part = key
        if metric != "mostFreqDriven" or part < 0:
            yield from (Row(metric=metric, numbers=row["numbers"]) for row in rows)
            return
        counts = np.concatenate([np.frombuffer(row["numbers"], np.int64) for row in rows]).reshape(-1, 4)
        totals, best = best_routes(pickle.loads(self.state.get()[0]) if self.state.exists() else None, counts)
        self.state.update((pickle.dumps(totals),))
        yield Row(metric=metric, numbers=best.tobytes())

    def close(self) -> None:
        pass


def _carried(rows: DataFrame, by: list[str], processor: StatefulProcessor, schema: str) -> DataFrame:
    return rows.groupBy(*by).transformWithState(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode="None")


def live_metrics(records: DataFrame, processed_clock: Column, consumed_clock: Column) -> DataFrame:
    """The ticks of each metric that new trip ``records`` add or change.

    The clocks may use ``produced_ms``, ``topic_offset`` and, the consumer's, ``processed_ms``.
    """
    stamped = trips.parse_trips(records).withColumn("processed_ms", processed_clock).withColumn("consumed_ms", consumed_clock)
    known = F.coalesce(trips.valid_route_filter(), F.lit(False))
    numbers = stamped.select(
        F.unix_micros("event_time").alias("time_us"), F.col("topic_partition").cast("long"), "topic_offset",
        *[F.coalesce(c, F.lit(NONE)).cast("long").alias(c) for c in ("consumed_ms", "processed_ms", "produced_ms")],
        known.cast("long").alias("valid"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ROUTE],
        F.coalesce(F.col("total_amount") * 100, F.lit(0)).cast("long").alias("cents"))
    minutes = numbers.select(*NUMBERS).mapInArrow(_by_minute, "minute long, numbers binary")
    sums = _carried(minutes, ["minute"], Minute(), "metric string, part int, numbers binary")
    ticks = _carried(_carried(sums, ["metric", "part"], RouteTotals(), "metric string, numbers binary"), ["metric"], LiveMetric(), TICK_SCHEMA)
    return ticks.withColumn("turnover", (F.col("cents").cast(AMOUNT_SUM) / 100).cast(AMOUNT_SUM)).drop("cents")
