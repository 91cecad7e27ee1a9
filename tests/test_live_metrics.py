"""What the live metrics pass on to one task: few rows, from which the exact ticks follow."""

from __future__ import annotations

from collections import Counter

import numpy as np

from cabmeter.streaming import trip_metrics as live


def test_latency_sample_from_the_choices_of_each_minute():
    rng = np.random.default_rng(1)
    seen, state, choices, sampled = 0, None, 0, {}
    for minute in range(3):
        produced = np.sort(rng.integers(0, 60_000, 20_037)) + 60_000 * minute
        records = np.column_stack([produced + 50, produced + 20, produced])
        records[::7, 0] = live.NONE
        for consumed, processed, made in records[99 - seen % 100::100].tolist():
            if consumed != live.NONE:
                sampled[(consumed // 2000 + 1) * 2000] = ((consumed - processed) / 1000, (consumed - made) / 1000)
        rows = live.latency_choices(minute, records)
        state, ticks = live.latency_ticks(state, rows)
        seen, choices = seen + len(records), choices + len(rows)
    assert state["seen"] == seen and state["ticks"] == sampled
    assert choices < seen / 5


def test_board_from_the_best_routes_of_each_group():
    rng = np.random.default_rng(2)
    totals, state, so_far, shown, passed = {}, None, Counter(), {}, 0
    for first in (0, 20):
        trips = np.column_stack([np.sort(rng.integers(first + 1, first + 21, 30_000)) * 2000, rng.integers(0, 40, (30_000, 2))])
        counts = np.column_stack(np.unique(trips, axis=0, return_counts=True))
        rows = [np.array([[trips[0, 0] - 1, 0, 0, 0], [trips[-1, 0] - 1, 0, 0, 0]])]
        for part in range(2):
            totals[part], best = live.best_routes(totals.get(part), counts[counts[:, 1] % 2 == part])
            rows.append(best)
        passed += sum(map(len, rows))
        state, ticks = live.board_ticks(state, np.concatenate(rows))
        got = dict(ticks)
        for tick in np.unique(trips[:, 0]).tolist():
            so_far.update(map(tuple, trips[trips[:, 0] == tick, 1:].tolist()))
            top = sorted(so_far.items(), key=lambda r: (-r[1], r[0]))[:3]
            assert got[tick] == ("".join(f"{p},{d},{n};" for (p, d), n in top),)
    assert passed < 300
