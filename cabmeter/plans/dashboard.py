"""The full dashboard feed: all four metrics as JSON payloads per 2 s tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.operators.ordered import materialize
from cabmeter.plans import routes, windows


def dashboard_feed(spark: SparkSession, tables_dir: str, latency_report: DataFrame) -> DataFrame:
    """Throughput, turnover, latency and top-routes payloads, one row per metric and tick.

    The top-routes payload is given for every throughput tick, computed over the
    records before that tick, once three routes exist. ``latency_report`` comes
    from the latency job with the deployment's clocks.
    """
    # Its ticks also drive the top-routes payload, so it is computed once.
    throughput = materialize(windows.throughput_report(spark, tables_dir))
    turnover = windows.turnover_report(spark, tables_dir)
    board = routes.top_routes_report_per_tick(spark, tables_dir, throughput.select("tick_end"))

    def feed(df: DataFrame, metric: str) -> DataFrame:
        return df.select(F.lit(metric).alias("metric"), "tick_end", "payload")

    return (feed(throughput, "throughput").unionByName(feed(turnover, "turnover"))
            .unionByName(feed(latency_report, "latency")).unionByName(feed(board, "mostFreqDriven")))
