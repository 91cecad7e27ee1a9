"""JSON payloads of the dashboard metrics (built with ``to_json``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOARD_KEYS = ("mostFreqDriven1", "mostFreqDriven1Freq", "mostFreqDriven2",
              "mostFreqDriven2Freq", "mostFreqDriven3", "mostFreqDriven3Freq")


def json_object(**fields: Column) -> Column:
    """A flat JSON object with the given keys, in the given order."""
    return F.to_json(F.struct(*[col.alias(key) for key, col in fields.items()]))


def throughput_payload(throughput: Column) -> Column:
    return json_object(throughput=throughput)


def turnover_payload(turnover: Column) -> Column:
    return json_object(turnover=turnover)


def latency_payload(processed: Column, consumed: Column) -> Column:
    return json_object(latencyProcessed=processed, latencyConsumed=consumed)


def board_payload() -> Column:
    """The six string keys of the top-routes report, read from same-named columns."""
    return json_object(**{key: F.col(key) for key in BOARD_KEYS})
