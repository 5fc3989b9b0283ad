"""Dashboard reports over the three count tables.

All rankings are deterministic: count descending, then the key ascending in
code-point order (nulls last).  Top-k runs as Spark's ordered take, which keeps
only ``k`` rows per partition before a single small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.events import month_of_month, year_of_month
from chatlens.functions.names import zero_fill
from chatlens.operators.members import user_display_names


def _ranked(top: DataFrame, order: list) -> DataFrame:
    """Add ``rank`` 1..n to an already limited frame (a handful of rows)."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_words(word_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used words: ``rank, word, count``."""
    order = [F.col("count").desc(), F.col("word").asc_nulls_last()]
    top = word_counts.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "word", "count")


def top_users(user_stats: DataFrame, members: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most active users by display name: ``rank, User, count``.

    Ranked by count, then ``UserID`` (nulls last); two ids with one display name
    stay separate rows, and a member with several directory rows counts once.
    """
    order = [F.col("count").desc(), F.col("UserID").asc_nulls_last()]
    top = user_stats.orderBy(*order).limit(k)
    return _ranked(user_display_names(top, members), order).select("rank", "User", "count")


def split_year_month(monthly: DataFrame) -> DataFrame:
    """``Year, Month, count`` from ``yyyy-MM`` keys; null months are ignored."""
    return (monthly.where(F.col("Month").isNotNull())
            .select(year_of_month(F.col("Month")).alias("Year"),
                    month_of_month(F.col("Month")).alias("Month"), "count"))


def available_years(monthly: DataFrame) -> DataFrame:
    """The distinct years that have messages, as four-digit text."""
    return split_year_month(monthly).select("Year").distinct()


def latest_year(monthly: DataFrame) -> DataFrame:
    """One row with the latest year that has messages; no row when there is none."""
    return (split_year_month(monthly).agg(F.max("Year").alias("Year"))
            .where(F.col("Year").isNotNull()))


def month_spine(years: DataFrame) -> DataFrame:
    """Months ``01`` to ``12`` for every row of ``years`` (column ``Year``)."""
    return (years.select("Year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_m"))
            .select("Year", F.format_string("%02d", "_m").alias("Month")))


def filter_year(monthly: DataFrame, year: str) -> DataFrame:
    """``Year, Month, count`` rows of one year."""
    return split_year_month(monthly).where(F.col("Year") == F.lit(str(year)))


def join_month_spine(counts: DataFrame, spine: DataFrame) -> DataFrame:
    """Every spine month with its count, 0 where ``counts`` has none."""
    return (spine.join(counts, ["Year", "Month"], "left")
            .select("Year", "Month", zero_fill(F.col("count")).cast("bigint").alias("count")))


def _months_by_year(monthly: DataFrame) -> DataFrame:
    """One row per year with a map from its months to their counts.

    A year holds at most twelve months, so each map is small however large the
    input; building the series from these rows needs a single pass over the
    counts, where a spine join would read them twice.
    """
    counts = split_year_month(monthly).groupBy("Year", "Month").agg(F.sum("count").alias("count"))
    return counts.groupBy("Year").agg(
        F.map_from_entries(F.collect_list(F.struct("Month", "count"))).alias("_months"))


def _expand_months(per_year: DataFrame) -> DataFrame:
    """``Year, Month, count`` for months 01 to 12 of every row, 0 where the map has none."""
    months = per_year.select("Year", "_months",
                             F.explode(F.transform(F.sequence(F.lit(1), F.lit(12)),
                                                   lambda m: F.format_string("%02d", m)))
                             .alias("Month"))
    return months.select("Year", "Month", zero_fill(F.element_at("_months", F.col("Month")))
                         .cast("bigint").alias("count"))


def monthly_series(monthly: DataFrame, year: str | None = None) -> DataFrame:
    """Twelve rows ``Month`` 01..12 with the year's message counts, 0 when none.

    ``year`` defaults to the latest year with messages; with no messages at all
    the default gives no rows, while an explicit year gives twelve zeros.
    """
    if year is None:
        latest = _months_by_year(monthly).orderBy(F.col("Year").desc()).limit(1)
        return _expand_months(latest).select("Month", "count")
    years = monthly.sparkSession.range(1).select(F.lit(str(year)).alias("Year"))
    counts = filter_year(monthly, year).groupBy("Year", "Month").agg(F.sum("count").alias("count"))
    return join_month_spine(counts, month_spine(years)).select("Month", "count")


def monthly_series_all_years(monthly: DataFrame) -> DataFrame:
    """Twelve zero-filled months for every year that has messages: ``Year, Month, count``."""
    return _expand_months(_months_by_year(monthly))


def dashboard_reports(word_counts: DataFrame, user_stats: DataFrame, monthly: DataFrame,
                      members: DataFrame, year: str | None = None) -> DataFrame:
    """The three dashboard reports as one table: ``report, rank, label, count``.

    ``top_words`` (ranks 1-10), ``top_users`` (1-3) and ``monthly`` (1-12 for
    the months of ``year``, by default the latest with messages).  A report without input has no rows.
    """
    words = top_words(word_counts).select(
        F.lit("top_words").alias("report"), "rank", F.col("word").alias("label"), "count")
    users = top_users(user_stats, members).select(
        F.lit("top_users").alias("report"), "rank", F.col("User").alias("label"), "count")
    months = monthly_series(monthly, year).select(
        F.lit("monthly").alias("report"), F.col("Month").cast("int").alias("rank"),
        F.col("Month").alias("label"), "count")
    if year is not None:
        months = months.join(monthly.limit(1).select(F.lit(1)), F.lit(True), "left_semi")
    return words.unionByName(users).unionByName(months)
