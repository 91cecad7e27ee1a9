"""Parsing of comma-separated record values into typed columns.

Values are split once per row (Spark's subexpression elimination shares the
split between the fields taken from it). Every conversion is a ``try_cast`` so a
damaged field becomes null instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmeter.schema import AMOUNT

# Positions inside the 17-field trip line (0-based).
PICKUP_FIELD = 7
DROPOFF_FIELD = 8
TOTAL_FIELD = 16
TRIP_FIELD_COUNT = 17

# Zone ids at or above this value are the lookup's "unknown" zones.
UNKNOWN_ZONE_FROM = 264


def split_fields(text: Column, sep: str = ",") -> Column:
    """All fields of a delimited value, trailing empty fields included."""
    return F.split(text, sep, -1)


def last_field(parts: Column) -> Column:
    return F.try_element_at(parts, F.lit(-1))


def field_from_end(parts: Column, n: int) -> Column:
    """The n-th field counted from the end (1 is the last); null when missing."""
    return F.try_element_at(parts, F.lit(-n))


def int_text(text: Column, type_name: str = "int") -> Column:
    """Integer written as text, surrounding blanks dropped; null if not an integer."""
    return F.trim(text).try_cast(type_name)


def amount_text(text: Column) -> Column:
    """Money written as text, rounded half up to cents; null if empty, not a number or NaN."""
    return F.trim(text).try_cast(AMOUNT)


def finite_double_text(text: Column) -> Column:
    """A double written as text; null unless it is a finite number.

    The cast alone would also take a type suffix, as in ``1.5f`` or ``2d``.
    """
    value = F.when(~text.rlike(r"[fFdD]\s*$"), F.trim(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def trip_field(parts: Column, index: int) -> Column:
    """Trip field ``index`` of a record value whose last field is the ingest stamp.

    The trip fields are all fields but the last, so a 16-field line never reads
    its stamp as the total amount.
    """
    return F.when(F.size(parts) > index + 1, F.get(parts, index))
