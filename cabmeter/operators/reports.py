"""Wide dashboard report rows built from ranked, labelled routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.functions.payloads import board_payload


def leaderboard_report(labelled: DataFrame, k: int = 3, by: list[str] | None = None) -> DataFrame:
    """Pivot ranks 1..k into ``mostFreqDrivenN`` (label) and ``mostFreqDrivenNFreq`` (count text).

    ``labelled`` has ``rank``, ``route`` and ``trips``. A group reports only
    when all k ranks are filled.
    """
    by = by or []
    aggs = []
    for r in range(1, k + 1):
        hit = F.col("rank") == r
        aggs.append(F.max(F.when(hit, F.col("route"))).alias(f"mostFreqDriven{r}"))
        aggs.append(F.max(F.when(hit, F.col("trips").cast("string"))).alias(f"mostFreqDriven{r}Freq"))
    # Ranks are unique within a group, so counting them counts the filled slots.
    filled = F.count(F.when(F.col("rank").between(1, k), F.lit(1))).alias("_filled")
    wide = labelled.groupBy(*by).agg(*aggs, filled)
    return wide.filter(F.col("_filled") == k).drop("_filled")


def with_board_payload(report: DataFrame) -> DataFrame:
    """Add ``payload``: the JSON object of the six report columns, all strings."""
    return report.withColumn("payload", board_payload()).select(*[c for c in report.columns], "payload")

