"""Result-topic jobs: the dashboard consumers of the four result topics, the
decoded result table, leaderboard history and feed validation, and consumer lag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.functions import payloads
from cabmeter.functions.clock import truncate_ts
from cabmeter.operators import gauges, lookup, ordered, results
from cabmeter.plans.history import exact_quantiles
from cabmeter.plans.windows import distinct_record_times
from cabmeter.sources import tables

REPORT_EVERY_MS = 2000


def record_source(spark: SparkSession, tables_dir: str, topic: str = results.THROUGHPUT_TOPIC) -> DataFrame:
    """The records of one result topic as string key and value with their event time."""
    recs = results.topic_records(tables.result_records(spark, tables_dir), topic)
    return recs.select("topic_partition", "topic_offset", "record_key", "value",
                       F.col("record_ts").alias("event_time"))


def result_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four result topics decoded into one typed table, with a ``decoded`` flag."""
    return results.decode_results(tables.result_records(spark, tables_dir))


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return results.topic_records(tables.result_records(spark, tables_dir), topic)


def _consumer_ticks(df: DataFrame, values: list[str]) -> DataFrame:
    return ordered.latest_per_tick(df, F.col("consumed_ms"), results.consumer_order(), values,
                                   REPORT_EVERY_MS)


def _consumer_gauge(df: DataFrame, value: str, out: str, floor: Column) -> DataFrame:
    return gauges.record_gauge(df, results.consumer_order(), None, value, out, floor=floor)


def throughput_topic_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throughput gauge (max of the last 11 counts, at least 0) per 2 s consumer tick."""
    recs = (_topic(spark, tables_dir, results.THROUGHPUT_TOPIC)
            .select("topic_partition", "topic_offset", "consumed_ms",
                    results.count_value(F.col("value")).alias("count"))
            .filter(F.col("count").isNotNull()))
    gauge = _consumer_gauge(recs, "count", "throughput", F.lit(0))
    ticks = _consumer_ticks(gauge, ["throughput"])
    return ticks.withColumn("payload", payloads.throughput_payload(F.col("throughput")))


def turnover_topic_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue gauge (max of the last 11 sums, at least 0.0) per 2 s consumer tick."""
    recs = (_topic(spark, tables_dir, results.TURNOVER_TOPIC)
            .select("topic_partition", "topic_offset", "consumed_ms",
                    results.amount_value(F.col("value")).alias("amount"))
            .filter(F.col("amount").isNotNull()))
    gauge = _consumer_gauge(recs, "amount", "turnover", F.lit(0.0))
    ticks = _consumer_ticks(gauge, ["turnover"])
    return ticks.withColumn("payload", payloads.turnover_payload(F.col("turnover")))


def piped_delays(value: Column, consumed_ms: Column) -> tuple[Column, Column]:
    """Seconds from processor to consumer (at least 0) and from producer to consumer; null unless both stamps are integers."""
    produced, processed = results.stamp_pair(value)
    both = produced.isNotNull() & processed.isNotNull()
    since = [((consumed_ms - ms) / 1000.0).cast("double") for ms in (processed, produced)]
    return F.when(both, F.greatest(F.lit(0.0), since[0])), F.when(both, since[1])


def piped_latency(piped: DataFrame) -> DataFrame:
    """Per piped record with two integer stamps: processor-to-consumer and end-to-end delay.

    ``latency_processed`` is clamped at 0; ``latency_consumed`` is not, so clock
    skew can make it negative. Both are double seconds.
    """
    produced, processed = results.stamp_pair(F.col("value"))
    stamped = (piped.select("topic_partition", "topic_offset", produced.alias("produced_ms"),
                            processed.alias("processed_ms"), "consumed_ms")
               .filter(F.col("produced_ms").isNotNull() & F.col("processed_ms").isNotNull()))
    return with_latencies(stamped)


def with_latencies(df: DataFrame) -> DataFrame:
    """Add the two dashboard latencies from ``produced_ms``, ``processed_ms`` and ``consumed_ms``."""
    processed = ((F.col("consumed_ms") - F.col("processed_ms")) / 1000.0).cast("double")
    consumed = ((F.col("consumed_ms") - F.col("produced_ms")) / 1000.0).cast("double")
    return (df.withColumn("latency_processed", F.when(processed.isNotNull(), F.greatest(F.lit(0.0), processed)))
            .withColumn("latency_consumed", consumed))


def piped_latency_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piped record, both delays in seconds, before reduction to report ticks."""
    return piped_latency(_topic(spark, tables_dir, results.PIPED_TOPIC))


def latency_topic_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest pair of delays per 2 s consumer tick, with its JSON payload."""
    lat = piped_latency_records(spark, tables_dir)
    ticks = _consumer_ticks(lat, ["latency_processed", "latency_consumed"])
    return ticks.withColumn("payload", payloads.latency_payload(F.col("latency_processed"),
                                                                 F.col("latency_consumed")))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of both latencies over all piped records."""
    qs = [0.5, 0.9, 0.99]
    lat = piped_latency_records(spark, tables_dir)
    est = lat.agg(F.percentile_approx("latency_processed", qs, 10000).alias("_p"),
                  F.percentile_approx("latency_consumed", qs, 10000).alias("_c"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_p").alias("p"),
                          F.col("_c").alias("c"))
    return est.select(F.explode(zipped).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.p").alias("latency_processed"),
        F.col("_z.c").alias("latency_consumed"))


def leaderboard_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked route rows of the packed boards on the leaderboard topic."""
    return results.unpack_boards(_topic(spark, tables_dir, results.BOARD_TOPIC))


def labelled_boards(boards: DataFrame, zones: DataFrame) -> DataFrame:
    """Full boards with the six report columns: each slot's route label and its count as text."""
    names = lookup.zone_names(zones)
    for n in (1, 2, 3):
        boards = lookup.with_zone_name(boards, names, f"pickup{n}", f"_pz{n}")
        boards = lookup.with_zone_name(boards, names, f"dropoff{n}", f"_dz{n}")
        boards = (boards.withColumn(f"mostFreqDriven{n}", lookup.route_label(F.col(f"_pz{n}"), F.col(f"_dz{n}")))
                  .withColumn(f"mostFreqDriven{n}Freq", F.col(f"trips{n}").cast("string")))
    return boards


def _labelled_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    boards = results.full_boards(_topic(spark, tables_dir, results.BOARD_TOPIC))
    return labelled_boards(boards, tables.zones(spark, tables_dir))


def leaderboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide report row per full board record: route labels and counts as text."""
    return _labelled_boards(spark, tables_dir).select("topic_partition", "topic_offset",
                                                      *payloads.BOARD_KEYS)


def leaderboard_topic_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last full board per 2 s consumer tick, labelled, with its JSON payload."""
    boards = _labelled_boards(spark, tables_dir)
    ticks = _consumer_ticks(boards, list(payloads.BOARD_KEYS))
    return ticks.withColumn("payload", payloads.board_payload())


BOARD_VALUES = [f"{c}{n}" for n in (1, 2, 3) for c in ("pickup", "dropoff", "trips")]


def leaderboard_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each full board that differs from the previous full board in consumer order."""
    boards = results.full_boards(_topic(spark, tables_dir, results.BOARD_TOPIC)).select(
        "topic_partition", "topic_offset", "consumed_ms", *BOARD_VALUES)
    with_prev = ordered.with_previous(boards, results.consumer_order(), None, BOARD_VALUES)
    same = F.lit(True)
    for c in BOARD_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    first = F.col("prev_trips1").isNull()
    changes = with_prev.filter(first | ~same).select("topic_partition", "topic_offset", "consumed_ms", *BOARD_VALUES)
    numbered = ordered.number_rows(changes, results.consumer_order(), out="change_no")
    return numbered.select("change_no", "consumed_ms", *BOARD_VALUES)


def leaderboard_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full boards whose slots are not in descending count order, with the first bad slot."""
    boards = results.full_boards(_topic(spark, tables_dir, results.BOARD_TOPIC))
    bad = (F.when(F.col("trips2") > F.col("trips1"), F.lit(2))
           .when(F.col("trips3") > F.col("trips2"), F.lit(3)))
    return (boards.withColumn("first_bad_slot", bad.cast("int"))
            .filter(F.col("first_bad_slot").isNotNull())
            .select("topic_partition", "topic_offset", "consumed_ms", "first_bad_slot",
                    F.col("value").alias("board")))


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result topic: records and the min, max, mean and negative count of poll lag (ms)."""
    recs = results.distinct_records(
        tables.result_records(spark, tables_dir).select("topic", "topic_partition", "topic_offset",
                                                        "record_ts", "consumed_ms"),
        ("topic", "topic_partition", "topic_offset"))
    lag = F.col("consumed_ms") - F.unix_millis(F.col("record_ts"))
    return (recs.withColumn("lag_ms", lag).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"), F.avg("lag_ms").cast("double").alias("avg_lag_ms"),
        F.count(F.when(F.col("lag_ms") < 0, F.lit(1))).alias("negative_lags")))


def load_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, the load on the trip topic and the exact median and 99th percentile of both delays under it."""
    minute = ("minute_start",)
    seconds = distinct_record_times(spark, tables_dir).groupBy(truncate_ts(F.col("record_ts"), 1).alias("second")).agg(
        F.count("*").alias("n"))
    report = seconds.groupBy(truncate_ts(F.col("second"), 60).alias("minute_start")).agg(
        F.sum("n").alias("records"), F.max("n").alias("peak_second"))
    processed, consumed = piped_delays(F.col("value"), F.col("consumed_ms"))
    delays = _topic(spark, tables_dir, results.PIPED_TOPIC).select(
        truncate_ts(F.col("record_ts"), 60).alias("minute_start"), processed.alias("processed"), consumed.alias("consumed"))
    for name in ("consumed", "processed"):
        counts = delays.filter(F.col(name).isNotNull()).groupBy(*minute, name).agg(F.count("*").alias("trips"))
        found = exact_quantiles(counts, minute, name, {f"{name}_median": (1, 2), f"{name}_p99": (99, 100)})
        report = report.join(found.withColumnRenamed("trips", f"{name}_samples"), "minute_start", "full")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    return report.select("minute_start", count("records").alias("records"), count("peak_second").alias("peak_second"),
                         count("consumed_samples").alias("samples"), "consumed_median", "consumed_p99", "processed_median",
                         "processed_p99")
