"""The per-tick top-three board equals a recount before every tick."""

from __future__ import annotations

import random


from cabmeter.operators import routes
from helpers import T0_MS, ts


def _brute(rows, tick, k=3):
    counts = {}
    for ms, p, d in rows:
        if T0_MS + ms < tick:
            counts[(p, d)] = counts.get((p, d), 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:k]
    return [(i + 1, p, d, n) for i, ((p, d), n) in enumerate(ranked)]


def test_board_per_tick_matches_recount(spark):
    rnd = random.Random(3)
    # A few heavy routes and many rare ones, over two minutes.
    rows = []
    for _ in range(900):
        ms = rnd.randint(0, 120_000)
        if rnd.random() < 0.5:
            p, d = rnd.choice([(1, 2), (2, 1), (3, 4), (5, 6)])
        else:
            p, d = rnd.randint(1, 40), rnd.randint(41, 80)
        rows.append((ms, p, d))
    trips = spark.createDataFrame([(ts(T0_MS + ms), p, d) for ms, p, d in rows],
                                  "event_time timestamp, pickup_id int, dropoff_id int")
    tick_list = [T0_MS + t for t in range(0, 124_000, 2000)]
    ticks = spark.createDataFrame([(t,) for t in tick_list], "tick_ms long")
    got = {}
    for r in routes.top_routes_per_tick(trips, ticks, block_ticks=4).collect():
        got.setdefault(r["tick_ms"], []).append((r["rank"], r["pickup_id"], r["dropoff_id"], r["trips"]))
    for tick in tick_list:
        assert sorted(got.get(tick, [])) == _brute(rows, tick), tick
