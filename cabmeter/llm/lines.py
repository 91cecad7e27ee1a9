"""Removal of boilerplate lines by how many of a site's pages carry them.

Menus, banners and legal notes repeat across the pages of one site but not
across the web, so a line is judged against its own site: the share of the
site's pages that contain it. Everything here is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.common import cut, small_side


def stripped(line: Column) -> Column:
    """A line without white space at its ends, the carriage return of Windows files included."""
    return F.btrim(line, F.lit(" \t\r\f\v"))


def line_hashes(text: Column) -> Column:
    """A hash for each distinct line that is not blank, white space at its ends ignored."""
    lines = F.filter(F.transform(F.split(text, "\n"), stripped), lambda line: line != "")
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def shared_lines(df: DataFrame, site: Column, text: Column, ratio: float, min_pages: int) -> DataFrame:
    """``(site, lines, total)``: hashes of the lines that repeat across a site, and its number of pages.

    A line counts once for each different text of the site, so copies of one
    page do not turn its lines into boilerplate. Sites hold at most (lines on a
    mean page / ``ratio``) such lines. Null counts as one site.
    """
    # The null line of each page counts the site's pages in the same pass.
    per_page = F.concat(F.array(F.lit(None).cast("long")), line_hashes(text))
    seen = (df.filter(text.isNotNull())
            .select(site.alias("site"), F.xxhash64(text).alias("page"), F.explode(per_page).alias("line"))
            .distinct())
    counts = cut(seen.groupBy("site", "line").agg(F.count("*").alias("pages")).filter(
        F.col("line").isNull() | (F.col("pages") >= min_pages)))
    totals = counts.filter("line is null").select(F.col("site").alias("at"), F.col("pages").alias("total"))
    return (counts.filter("line is not null").join(totals, F.col("site").eqNullSafe(F.col("at")))
            .filter(F.col("pages") > ratio * F.col("total"))
            .groupBy("site").agg(F.collect_list("line").alias("lines"), F.first("total").alias("total")))


def without_lines(whole: Column, lines: Column) -> Column:
    """The lines of a page but those whose hash is in ``lines``; blank ones stay."""
    return F.filter(whole, lambda line: ~F.array_contains(lines, F.xxhash64(stripped(line))) | (stripped(line) == ""))


def mostly_own(whole: Column, own: Column, most: float) -> Column:
    """Whether at most ``most`` of a page's lines, or of its characters, are shared with other pages."""
    size = lambda lines: F.length(F.concat_ws("", lines))
    return (F.size(whole) - F.size(own) <= most * F.size(whole)) | (size(whole) - size(own) <= most * size(whole))


def boilerplate_lines(df: DataFrame, site: Column, text: Column, ratio: float, min_pages: int,
                      most: float) -> DataFrame:
    """``(site, lines, sure)``: each site's shared lines, and those of them that are no copied passage.

    Pages that copy each other with small changes also share their lines. A
    line is ``sure`` if enough pages that are mostly their own text carry it.
    """
    shared = cut(shared_lines(df, site, text, ratio, min_pages))
    found = small_side(shared, F.size("lines") * 8 + 48)
    pages = df.filter(text.isNotNull()).select(site.alias("of_site"), text.alias("text"))
    whole = F.split("text", "\n")
    seen = (pages.join(found, F.col("of_site").eqNullSafe(F.col("site")))
            .filter(mostly_own(whole, without_lines(whole, F.col("lines")), most))
            .select("site", "total", F.xxhash64("text").alias("page"),
                    F.explode(F.array_intersect(line_hashes(F.col("text")), "lines")).alias("line"))
            .distinct())
    sure = (seen.groupBy("site", "line").agg(F.count("*").alias("pages"), F.first("total").alias("total"))
            .filter((F.col("pages") >= min_pages) & (F.col("pages") > ratio * F.col("total")))
            .groupBy(F.col("site").alias("at")).agg(F.collect_list("line").alias("sure")))
    return (shared.join(sure, F.col("site").eqNullSafe(F.col("at")), "left")
            .select("site", "lines", F.coalesce("sure", F.array().cast("array<long>")).alias("sure")))


def drop_boilerplate(df: DataFrame, site: Column, text: str, ratio: float = 0.01, min_pages: int = 5,
                     most: float = 0.5) -> DataFrame:
    """``df`` with boilerplate lines cut from column ``text``, and a last column ``dropped_lines``.

    A line goes if over ``ratio`` of its site's pages, and at least
    ``min_pages``, contain it. Pages that share over ``most`` of their lines and
    of their characters may be copies of each other, which is for near-duplicate
    removal to settle: they lose only the lines that as many pages with mostly
    their own text carry too. No row is removed. Null texts stay null; an
    existing column ``dropped_lines`` is replaced.
    """
    found = cut(boilerplate_lines(df, site, F.col(text), ratio, min_pages, most))
    found = small_side(found, (F.size("lines") + F.size("sure")) * 8 + 40)
    # The row travels as one struct, so no column of df can clash with the site's.
    rows = df.drop("dropped_lines")
    fields = rows.columns
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("page"), site.alias("of_site"))
    joined = rows.join(found, F.col("of_site").eqNullSafe(F.col("site")), "left")

    whole = F.split(F.col(f"page.`{text}`"), "\n")
    both = joined.select("page", "sure", whole.alias("whole"),
                         F.when(F.col("lines").isNull(), whole).otherwise(without_lines(whole, F.col("lines"))).alias("own"))
    both = both.select("page", "whole", F.when(mostly_own(F.col("whole"), F.col("own"), most), F.col("own"))
                       .otherwise(without_lines(F.col("whole"), F.col("sure"))).alias("kept"))
    dropped = F.size("whole") - F.size("kept")
    columns = [F.when(dropped > 0, F.concat_ws("\n", "kept")).otherwise(F.col(f"page.`{c}`")).alias(c) if c == text
               else F.col(f"page.`{c}`") for c in fields]
    return both.select(*columns, F.when(dropped > 0, dropped).otherwise(0).alias("dropped_lines"))
