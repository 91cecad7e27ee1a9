"""Hopping-window aggregates: 10 s windows starting every second.

Windows are epoch-aligned and half-open, ``[start, start + size)``, so a record
falls into ``size / slide`` windows and an empty window yields no row.

Instead of copying every record into all of its windows (Spark's ``window()``
expands each input row ``size / slide`` times), records are first aggregated
into one-slide *panes*; a pane lies entirely inside the windows that start in
the ``size / slide`` slides before it, so only the pane aggregates are expanded.
The expansion therefore scales with the time span, not with the record count,
and the pane aggregation is partial (map-side) before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.clock import commit_ms as commit_of, floor_div
from cabmeter.schema import AMOUNT_SUM

WINDOW_SECONDS = 10
SLIDE_SECONDS = 1
COMMIT_MS = 500
RUN_PANES = 3600  # panes of one group that a task puts in order


def pane_of(ts: Column, slide_seconds: int = SLIDE_SECONDS) -> Column:
    """Index of the slide-long pane holding ``ts`` (epoch seconds / slide)."""
    return floor_div(F.unix_seconds(ts), slide_seconds)


def _expand_panes(df: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Copy each pane row to the windows containing it, as ``window_start``/``window_end``."""
    per = size_seconds // slide_seconds
    start_pane = F.explode(F.sequence(F.col("pane") - (per - 1), F.col("pane")))
    return (df.withColumn("_wpane", start_pane)
            .withColumn("window_start", F.timestamp_seconds(F.col("_wpane") * slide_seconds))
            .withColumn("window_end", F.timestamp_seconds((F.col("_wpane") + per) * slide_seconds))
            .drop("_wpane", "pane"))


def _check(size_seconds: int, slide_seconds: int) -> None:
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a whole number of slides")


def window_counts(df: DataFrame, time_col: str, by: tuple[str, ...] = (),
                  size_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS,
                  out: str = "records") -> DataFrame:
    """Rows per hopping window (and per ``by`` key), by the window time ``time_col``."""
    _check(size_seconds, slide_seconds)
    panes = (df.groupBy(*by, pane_of(F.col(time_col), slide_seconds).alias("pane"))
             .agg(F.count(F.lit(1)).alias("_n")))
    return (_expand_panes(panes, size_seconds, slide_seconds)
            .groupBy(*by, "window_start", "window_end")
            .agg(F.sum("_n").alias(out)))


def window_sums(df: DataFrame, time_col: str, measure: str, by: tuple[str, ...] = (),
                size_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS,
                out: str = "turnover") -> DataFrame:
    """Sum of the non-null ``measure`` per hopping window, 0 when a window has none.

    Every record places its window, so a window whose measures are all null
    still appears, with a sum of 0.
    """
    _check(size_seconds, slide_seconds)
    panes = (df.groupBy(*by, pane_of(F.col(time_col), slide_seconds).alias("pane"))
             .agg(F.sum(measure).alias("_s")))
    summed = (_expand_panes(panes, size_seconds, slide_seconds)
              .groupBy(*by, "window_start", "window_end")
              .agg(F.sum("_s").alias("_s")))
    return summed.select(*by, "window_start", "window_end",
                         F.coalesce(F.col("_s"), F.lit(0)).cast(AMOUNT_SUM).alias(out))


def window_updates(df: DataFrame, time_col: str, measure: str | None = None,
                   commit_ms: int = COMMIT_MS, size_seconds: int = WINDOW_SECONDS,
                   slide_seconds: int = SLIDE_SECONDS, out: str = "records") -> DataFrame:
    """Running value of every window after each commit that emits any of its records.

    A record's commit is the next ``commit_ms`` boundary after its time; all
    updates of one window within a commit are merged. ``out`` is the count of
    the window's records committed so far, or, with ``measure``, the sum of
    their non-null measures (0 when none). Each window receives updates from at
    most ``size / commit`` commits, so the running total is a window function
    over a small, bounded partition.
    """
    _check(size_seconds, slide_seconds)
    if (slide_seconds * 1000) % commit_ms:
        raise ValueError("the slide must be a whole number of commits")
    emit = commit_of(F.unix_millis(F.col(time_col)), commit_ms)
    # A commit interval lies inside one slide, so all its records share one pane.
    pane = floor_div(emit - commit_ms, slide_seconds * 1000)
    agg = F.count(F.lit(1)) if measure is None else F.sum(measure)
    commits = df.groupBy(emit.alias("emit_ms"), pane.alias("pane")).agg(agg.alias("_v"))
    expanded = _expand_panes(commits, size_seconds, slide_seconds)
    running = F.sum("_v").over(Window.partitionBy("window_start").orderBy("emit_ms")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    value = running if measure is None else F.coalesce(running, F.lit(0)).cast(AMOUNT_SUM)
    return expanded.select("emit_ms", "window_start", "window_end", value.alias(out))


def busy_periods(df: DataFrame, time_col: str, by: tuple[str, ...], least: int,
                 size_seconds: int = WINDOW_SECONDS, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """The stretches of time that hopping windows of at least ``least`` rows cover without a gap.

    Returns ``period_start``, ``period_end``, ``peak`` (rows of the fullest
    window) and ``rows`` (rows within the period) per ``by`` group and period.
    Panes are first joined to runs within blocks of time, so a group is spread
    over many tasks and only its runs come together in one.
    """
    _check(size_seconds, slide_seconds)
    per = size_seconds // slide_seconds
    panes = df.groupBy(*by, pane_of(F.col(time_col), slide_seconds).alias("pane")).agg(F.count(F.lit(1)).alias("_n"))
    busy = (panes.select(*by, "_n", F.explode(F.sequence(F.col("pane") - (per - 1), F.col("pane"))).alias("first"))
            .groupBy(*by, "first").agg(F.sum("_n").alias("peak")).filter(F.col("peak") >= least))
    inside = busy.select(*by, F.explode(F.sequence(F.col("first"), F.col("first") + (per - 1))).alias("pane"),
                         "peak", F.lit(0).cast("long").alias("rows"))
    covered = (inside.unionByName(panes.select(*by, "pane", F.lit(None).cast("long").alias("peak"), F.col("_n").alias("rows")))
               .groupBy(*by, "pane").agg(F.max("peak").alias("peak"), F.sum("rows").alias("rows"))
               .filter(F.col("peak").isNotNull()).withColumn("block", floor_div(F.col("pane"), RUN_PANES)))
    place = F.row_number().over(Window.partitionBy(*by, "block").orderBy("pane"))
    total = [F.max("peak").alias("peak"), F.sum("rows").alias("rows")]
    runs = covered.withColumn("run", F.col("pane") - place).groupBy(*by, "block", "run").agg(
        F.min("pane").alias("start"), (F.max("pane") + 1).alias("end"), *total)
    in_order = Window.partitionBy(*by).orderBy("start")
    apart = F.coalesce(F.lag("end").over(in_order) < F.col("start"), F.lit(True)).cast("int")
    periods = (runs.withColumn("apart", apart).withColumn("period", F.sum("apart").over(in_order))
               .groupBy(*by, "period").agg(F.min("start").alias("start"), F.max("end").alias("end"), *total))
    return periods.select(*by, F.timestamp_seconds(F.col("start") * slide_seconds).alias("period_start"),
                          F.timestamp_seconds(F.col("end") * slide_seconds).alias("period_end"), "peak", "rows")
