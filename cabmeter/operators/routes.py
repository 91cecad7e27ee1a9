"""Route counting, exact top-k, labels and the packed leaderboard text.

Counts are keyed by directed route. The aggregation is partial (map-side) and
then shuffled on the route, so a hot route (one zone may carry a large share of
all trips) is collapsed to one row per map task before any shuffle. The top-k
is a bounded ``TakeOrderedAndProject``: each task keeps k rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.clock import floor_div, tick_end_ms
from cabmeter.operators import lookup
from cabmeter.operators.ordered import materialize as ordered_materialize

ROUTE = ("pickup_id", "dropoff_id")


def route_counts(valid_trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Trips per directed route (and per ``by`` group)."""
    return (valid_trips.groupBy(*by, *ROUTE)
            .agg(F.count(F.lit(1)).alias("trips")))


def route_order() -> list[Column]:
    """Ranking order: most trips first, ties by pickup id then drop-off id."""
    return [F.col("trips").desc(), F.col("pickup_id").asc(), F.col("dropoff_id").asc()]


def top_routes(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most driven routes with ``rank`` 1..k (fewer if fewer routes exist)."""
    top = counts.orderBy(*route_order()).limit(k)
    # At most k rows reach this window, so one partition is fine.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*route_order())))
    return ranked.select(F.col("rank").cast("int"), "pickup_id", "dropoff_id", "trips")


def top_routes_by(counts: DataFrame, by: list[str], k: int = 3) -> DataFrame:
    """The k most driven routes of each ``by`` group, ranked 1..k.

    A group holds at most one row per route, which the zone domain bounds.
    """
    w = Window.partitionBy(*by).orderBy(*route_order())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def route_labels(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_zone``, ``dropoff_zone`` and ``route`` ('<pickup> - <dropoff>')."""
    names = lookup.zone_names(zones)
    out = lookup.with_zone_name(routes, names, "pickup_id", "pickup_zone")
    out = lookup.with_zone_name(out, names, "dropoff_id", "dropoff_zone")
    return out.withColumn("route", lookup.route_label(F.col("pickup_zone"), F.col("dropoff_zone")))


def slot_text(pickup: Column, dropoff: Column, trips: Column) -> Column:
    """One leaderboard slot ``p,d,n;``; an empty slot is ``,0;``."""
    filled = F.concat_ws(",", pickup.cast("string"), dropoff.cast("string"), trips.cast("string"))
    return F.concat(F.when(pickup.isNotNull(), filled).otherwise(F.lit(",0")), F.lit(";"))


def with_board(ranked: DataFrame, by: list[str], k: int = 3) -> DataFrame:
    """Add ``board``, the packed text of each ``by`` group's ranks 1..k, to every row.

    A window over the group (at most k rows) instead of an aggregate and a join,
    so the ranked rows are computed once.
    """
    group = Window.partitionBy(*by)
    slots = []
    for r in range(1, k + 1):
        hit = F.col("rank") == r
        slots.append(slot_text(F.max(F.when(hit, F.col("pickup_id"))).over(group),
                               F.max(F.when(hit, F.col("dropoff_id"))).over(group),
                               F.max(F.when(hit, F.col("trips"))).over(group)))
    return ranked.withColumn("board", F.concat(*slots))


def leaderboard_pack(ranked: DataFrame, k: int = 3, by: list[str] | None = None) -> DataFrame:
    """Collapse ranked rows (rank 1..k) into the packed board ``p,d,n;p,d,n;p,d,n;``.

    Without ``by`` the result is exactly one row, even for an empty input.
    """
    by = by or []
    slots = []
    for r in range(1, k + 1):
        hit = F.col("rank") == r
        slots.append(slot_text(F.max(F.when(hit, F.col("pickup_id"))),
                               F.max(F.when(hit, F.col("dropoff_id"))),
                               F.max(F.when(hit, F.col("trips")))))
    return ranked.groupBy(*by).agg(F.concat(*slots).alias("board"))


BOARD_STEP = "step long, rank int, pickup_id int, dropoff_id int, trips long"


def _boards_at(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Carry a board of ``k`` routes through ``rows`` in order of ``step``.

    A row with a route brings its count; one without asks for the board after
    all counts of its step and before.
    """
    board: dict[tuple[int, int], int] = {}
    out = []
    ordered = rows.sort_values(["step", "pickup_id"], na_position="last")
    for step, pickup, dropoff, trips in zip(*(ordered[c].tolist() for c in ("step", *ROUTE, "trips"))):
        if pd.notna(pickup):
            board[int(pickup), int(dropoff)] = int(trips)
            continue
        board = dict(sorted(board.items(), key=lambda r: (-r[1], r[0]))[:k])
        out += [(step, rank, *route, n) for rank, (route, n) in enumerate(board.items(), 1)]
    return pd.DataFrame(out, columns=["step", "rank", *ROUTE, "trips"])


def _best(rows: DataFrame, step: str, k: int) -> DataFrame:
    order = Window.partitionBy(step).orderBy(*route_order())
    return rows.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k).drop("_r")


def top_routes_per_tick(valid_trips: DataFrame, ticks: DataFrame, every_ms: int = 2000, k: int = 3,
                        block_ticks: int = 1800) -> DataFrame:
    """The exact top-k board as of every tick: routes ranked over the trips before ``tick_ms``.

    ``valid_trips`` has ``pickup_id``, ``dropoff_id`` and ``event_time``;
    ``ticks`` has ``tick_ms`` (multiples of ``every_ms``).

    Route counts only grow, so the board after a tick consists of routes on the
    board before it and of the k best routes updated in it. The same holds for
    blocks of ``block_ticks``. So the board is first carried from block to
    block, a few rows each, and then through the ticks of all blocks at once:
    the work grows with the number of ticks, whatever the time span.
    """
    tick = tick_end_ms(F.unix_millis(F.col("event_time")), every_ms).alias("step")
    per_tick = valid_trips.groupBy(*ROUTE, tick).agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*ROUTE).orderBy("step"))
    block = floor_div(F.col("step"), every_ms * block_ticks)
    counts = ordered_materialize(per_tick.select("step", *ROUTE, so_far.alias("trips"), block.alias("block")))
    asked = ticks.select(F.col("tick_ms").alias("step")).withColumn("block", block)

    def carried(rows: pd.DataFrame) -> pd.DataFrame:
        return _boards_at(rows, k)

    # A block's own counts reach the next block.
    in_block = counts.groupBy("block", *ROUTE).agg(F.max("trips").alias("trips"))
    starts = (_best(in_block, "block", k).select((F.col("block") + 1).alias("step"), *ROUTE, "trips")
              .unionByName(asked.select(F.col("block").alias("step")).distinct(), allowMissingColumns=True)
              .groupBy().applyInPandas(carried, BOARD_STEP))
    rows = (_best(counts, "step", k)
            .unionByName(starts.select(F.lit(0).cast("long").alias("step"), *ROUTE, "trips", F.col("step").alias("block")))
            .unionByName(asked, allowMissingColumns=True))
    boards = rows.groupBy("block").applyInPandas(carried, BOARD_STEP)
    return boards.select(F.col("step").alias("tick_ms"), "rank", *ROUTE, "trips")
