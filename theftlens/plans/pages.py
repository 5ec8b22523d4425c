"""Paging through the full report listing by keys, so that page 10,000 costs as much as page 1.

The listing holds every report row once, by state, report year and report id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from theftlens.session import new_run_dir
from theftlens.sources.sinks import stage
from theftlens.sources.tables import read_table

ORDER = ["state", "report_year", "report_id"]
PAGE_ROWS = 100


def _places(reports: DataFrame) -> DataFrame:
    """``ORDER``, ``place`` (from 0) of every row of the listing, and ``total``, its length.

    The listing is sorted by ranges and stored once, so no task sorts a large jurisdiction or the
    whole listing.  What stands before a range is added up from the ranges' counts.
    """
    spark = reports.sparkSession
    listing = (reports.select(*ORDER).repartitionByRange(*ORDER).distinct().sortWithinPartitions(*ORDER)
               .withColumn("at", F.monotonically_increasing_id()))
    # The upper bits of that number count the ranges, the lower 33 the rows of one.
    rows = stage(listing, new_run_dir(spark, "report_page_index")).withColumn("range", F.shiftright("at", 33))
    # One row for each range, so these windows stay small.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = rows.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("outside"), F.sum("n").over(whole).alias("total"))
    return rows.join(F.broadcast(ranges), "range").select(
        *ORDER, (F.col("outside") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("place"), "total")


def page_index(reports: DataFrame, size: int = PAGE_ROWS) -> DataFrame:
    """Each page's number (from 0), first and last row, and number of rows."""
    if size < 1:
        raise ValueError("a page holds one row at least")
    # Only a page's first and last row go on.
    ends = _places(reports).filter((F.col("place") % size == 0) | ((F.col("place") + 1) % size == 0)
                                   | (F.col("place") + 1 == F.col("total")))
    pages = ends.groupBy(F.floor(F.col("place") / size).cast("bigint").alias("page")).agg(
        F.min(F.struct(*ORDER)).alias("first"), F.max(F.struct(*ORDER)).alias("last"),
        (F.max("place") - F.min("place") + 1).alias("page_rows"))
    return pages.select("page", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ORDER],
                        "page_rows")


def report_page_index(spark: SparkSession, data_dir: str, size: int = PAGE_ROWS) -> DataFrame:
    """The bounds of every page of the report listing."""
    return page_index(read_table(spark, data_dir, "theft_reports", ORDER), size)


def _after(row: list, or_equal: bool) -> Column:
    """Whether a row of the listing stands after ``row``; the scan can skip files by state."""
    state, year, number = [F.lit(v) for v in row]
    last = F.col("report_id") >= number if or_equal else F.col("report_id") > number
    later = (F.col("report_year") > year) | ((F.col("report_year") == year) & last)
    return (F.col("state") >= state) & ((F.col("state") > state) | later)


def rows_of_page(reports: DataFrame, page: Row) -> DataFrame:
    """The rows of a page, in order, from its row of ``page_index``."""
    first, last = [[page[f"{end}_{c}"] for c in ORDER] for end in ("first", "last")]
    inside = (F.col("state") <= F.lit(last[0])) & _after(first, True) & ~_after(last, False)
    return reports.where(inside).dropDuplicates(["report_id"]).orderBy(*ORDER)


def next_page(reports: DataFrame, seen: Row, size: int = PAGE_ROWS) -> DataFrame:
    """The ``size`` rows after the last row that a caller has seen."""
    return (reports.where(_after([seen[c] for c in ORDER], False)).dropDuplicates(["report_id"])
            .orderBy(*ORDER).limit(size))


REPORT_PAGE_INDEX_SQL = """
WITH r AS (SELECT DISTINCT state, report_year, report_id FROM theft_reports),
p AS (SELECT *, (row_number() OVER (ORDER BY state, report_year, report_id) - 1) // 100 AS page FROM r)
SELECT CAST(page AS BIGINT) AS page, min_by(state, (state, report_year, report_id)) AS first_state,
       min_by(report_year, (state, report_year, report_id)) AS first_report_year,
       min_by(report_id, (state, report_year, report_id)) AS first_report_id,
       max_by(state, (state, report_year, report_id)) AS last_state,
       max_by(report_year, (state, report_year, report_id)) AS last_report_year,
       max_by(report_id, (state, report_year, report_id)) AS last_report_id, count(*) AS page_rows
FROM p GROUP BY page"""
