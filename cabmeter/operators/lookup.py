"""Lookups against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor. Beyond it the
# lookup falls back to a shuffle join chosen by Spark.
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(dim)`` if it holds at most ``max_rows`` rows, else ``dim`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the
    dimension turns out to be large.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def zone_names(zones: DataFrame) -> DataFrame:
    """The id-to-name part of the zone lookup, ready to broadcast."""
    return checked_broadcast(zones.select("location_id", "zone"))


def with_zone_name(df: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Left-join the zone name for ``id_col`` as ``name_col`` (null when the id has no row)."""
    renamed = names.select(F.col("location_id").alias(f"_{name_col}_id"),
                           F.col("zone").alias(name_col))
    return (df.join(renamed, df[id_col] == renamed[f"_{name_col}_id"], "left")
            .drop(f"_{name_col}_id"))


def route_label(pickup_zone: Column, dropoff_zone: Column) -> Column:
    """``'<pickup zone> - <dropoff zone>'``; a missing name prints as the text ``null``."""
    return F.concat(F.coalesce(pickup_zone, F.lit("null")), F.lit(" - "),
                    F.coalesce(dropoff_zone, F.lit("null")))
