"""Builders of small record tables for tests."""

from __future__ import annotations

import datetime as dt

T0_MS = 1704067200000  # 2024-01-01 00:00:00 UTC

TRIP_SCHEMA = "topic_partition int, topic_offset bigint, record_key string, value string, record_ts timestamp"


def trip_line(pickup, dropoff, total, vendor="1") -> str:
    """A 17-field trip line with the given zone ids and total (invented values)."""
    fields = [vendor, "2024-01-01 00:00:00", "2024-01-01 00:09:00", "1", "1.20", "1", "N",
              str(pickup), str(dropoff), "1", "7.50", "0.50", "0.50", "1.20", "0.00", "0.30", str(total)]
    return ",".join(fields)


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).replace(tzinfo=None)


def record(offset: int, ms_after_t0: int, line: str | None, partition: int = 0, stamp: bool = True):
    """A trip-topic record: the line with its ingest stamp, at T0 + ms_after_t0."""
    produced = T0_MS + ms_after_t0
    value = None if line is None else (f"{line},{produced}" if stamp else line)
    return (partition, offset, "dummy", value, ts(produced))


# Ten golden trips: window edges, ties, same-zone, unknown zones and a refund.
GOLDEN = [
    (0, 161, 237, "10.00"), (500, 132, 230, "58.30"), (1000, 236, 237, "7.80"),
    (2500, 236, 237, "8.30"), (4000, 236, 237, "6.95"), (9999, 237, 236, "9.35"),
    (10000, 237, 236, "12.25"), (10500, 48, 48, "5.00"), (11000, 264, 161, "20.00"),
    (12000, 161, 265, "-4.30"),
]


def golden_records():
    return [record(i, ms, trip_line(p, d, t)) for i, (ms, p, d, t) in enumerate(GOLDEN)]
