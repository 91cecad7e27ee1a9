"""Epoch arithmetic on timestamps, exact and independent of the session time zone.

All interval arithmetic is integral: ``pmod`` gives the floor remainder, so
boundaries never suffer from floating-point division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(x: Column, n: int) -> Column:
    """Floor of ``x / n`` for a whole-number column and a positive integer ``n``.

    The dividend is first made an exact multiple of ``n``, so the quotient is
    exact for any value below 2**53 (epoch microseconds until the year 2255).
    """
    return ((x - F.pmod(x, F.lit(n))) / n).cast("long")


def floor_to(x: Column, n: int) -> Column:
    """Largest multiple of ``n`` not above ``x``."""
    return (x - F.pmod(x, F.lit(n))).cast("long")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, microseconds truncated."""
    return F.unix_millis(ts)


def epoch_second(ts: Column) -> Column:
    return F.unix_seconds(ts)


def truncate_ts(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long epoch-aligned interval holding ``ts`` (UTC)."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(ts), seconds))


def tick_end_ms(ms: Column, every_ms: int) -> Column:
    """End of the epoch-aligned half-open interval [end - every, end) holding ``ms``."""
    return floor_to(ms, every_ms) + every_ms


def commit_ms(ms: Column, interval_ms: int) -> Column:
    """The commit at which a record stamped ``ms`` is emitted: the next interval boundary."""
    return tick_end_ms(ms, interval_ms)
