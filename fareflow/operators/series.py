"""Fare series analytics: daily lowest fares, blackout flags, periods, insights.

A fare series is one airline's prices for one directed route and cabin
(``SERIES_KEY``). Each series is first reduced to one lowest positive fare
per departure date, so a series holds at most one row per calendar day:
the windows below are partitioned by series and stay small however large
the fact grows, and the number of tasks grows with the fact's rows.

A day is a *blackout* day when its fare is strictly above ``factor`` times
the series mean. With ``factor = p / q`` the test is done in integers,
``q * fare * n > p * sum``, so an exact tie (56 in 42, 42, 56) is not
flagged. A *period* is a maximal run of flagged days adjacent in date
order; a missing date does not break a run, an unflagged day does.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.schemas import INSIGHT_PERIOD, SENTINEL_DATE, SERIES_KEY

BLACKOUT_FACTOR = Fraction(6, 5)
# Fare rows that one task reduces, sorts and flags; bounds its memory however large the fact is.
ROWS_PER_TASK = 200_000


def _factor(factor) -> Fraction:
    return Fraction(str(factor)) if not isinstance(factor, Fraction) else factor


def priced_days(fact: DataFrame, sentinel: str = SENTINEL_DATE) -> DataFrame:
    """Series, departure date and fare of every fact row that counts for its series.

    Rows with a non-positive or NULL fare, a NULL key part, or the placeholder
    departure date are left out.
    """
    dept_date = F.to_date(F.col("dept_datetime"))
    keep = (F.col("fare") > 0) & (dept_date != F.lit(sentinel).cast("date"))
    for c in SERIES_KEY:
        keep = keep & F.col(c).isNotNull()
    return fact.where(keep).select(*SERIES_KEY, dept_date.alias("dept_date"), "fare")


def tasks_for(fact: DataFrame) -> int:
    """Tasks that the fact's rows are dealt to, so that each gets about ``ROWS_PER_TASK`` at most."""
    return max(fact.sparkSession.sparkContext.defaultParallelism, fact.count() // ROWS_PER_TASK + 1)


def daily_lowest_fare(fact: DataFrame, sentinel: str = SENTINEL_DATE, tasks: int | None = None) -> DataFrame:
    """One row per series and departure date: the lowest positive fare and its row count.

    Rows are dealt out before they are reduced: a task that reduced a whole file
    split would hold as many days as the split does.
    """
    days = priced_days(fact, sentinel).repartition(tasks or tasks_for(fact), *SERIES_KEY, "dept_date")
    return days.groupBy(*SERIES_KEY, "dept_date").agg(F.min("fare").alias("fare"), F.count(F.lit(1)).alias("stored_rows"))


def whole_series(fact: DataFrame) -> DataFrame:
    """The daily lowest fares with all days of a series in one task, and few series in each."""
    tasks = tasks_for(fact)
    return daily_lowest_fare(fact, tasks=tasks).repartition(tasks, *SERIES_KEY)


def flag_days(days: DataFrame, key: list[str], factor=BLACKOUT_FACTOR) -> DataFrame:
    """Add ``fare_sum``, ``days``, ``series_mean`` and ``is_blackout`` to each day.

    The mean includes flagged days. ``days`` must hold one row per key and date.
    """
    f = _factor(factor)
    w = Window.partitionBy(*key)
    s = F.sum("fare").over(w)
    n = F.count(F.lit(1)).over(w)
    return (
        days.withColumn("fare_sum", s)
        .withColumn("days", n)
        .withColumn("series_mean", F.col("fare_sum") / F.col("days"))
        .withColumn(
            "is_blackout",
            F.coalesce(
                F.lit(f.denominator) * F.col("fare") * F.col("days")
                > F.lit(f.numerator) * F.col("fare_sum"),
                F.lit(False),
            ),
        )
    )


def flag_blackout(fact: DataFrame, factor=BLACKOUT_FACTOR) -> DataFrame:
    """Each series day with its fare, the series mean and the blackout flag."""
    return flag_days(whole_series(fact), SERIES_KEY, factor).select(
        *SERIES_KEY, "dept_date", "fare", "series_mean", "is_blackout"
    )


def route_mean_price(fact: DataFrame) -> DataFrame:
    """Days, fare sum and mean daily fare of every series."""
    return (
        daily_lowest_fare(fact)
        .groupBy(*SERIES_KEY)
        .agg(F.count(F.lit(1)).alias("days"), F.sum("fare").alias("fare_sum"))
        .withColumn("mean_fare", F.col("fare_sum") / F.col("days"))
    )


def sort_series_by_date(fact: DataFrame) -> DataFrame:
    """Every series day with its 1-based position in date order."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("dept_date")
    return whole_series(fact).select(
        *SERIES_KEY, "dept_date", "fare", F.row_number().over(w).cast("int").alias("day_index")
    )


def label_runs(flagged: DataFrame, key: list[str], order: str) -> DataFrame:
    """Add ``run``: flagged rows of one unbroken run share a label.

    The label is the running count of unflagged rows, so it changes exactly
    where an unflagged row interrupts the flagged ones (gaps and islands).
    """
    w = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("run", F.sum(F.when(F.col("is_blackout"), 0).otherwise(1)).over(w))


def periods_of(flagged: DataFrame, key: list[str], order: str = "dept_date") -> DataFrame:
    """One row per key and period: number, first and last day, day count."""
    runs = (
        label_runs(flagged, key, order)
        .where("is_blackout")
        .groupBy(*key, "run")
        .agg(
            F.min(order).alias("start_date"),
            F.max(order).alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
    )
    w = Window.partitionBy(*key).orderBy("start_date")
    return runs.select(
        *key,
        F.row_number().over(w).cast("int").alias("period_no"),
        "start_date",
        "end_date",
        "days",
    )


def blackout_periods(fact: DataFrame, factor=BLACKOUT_FACTOR) -> DataFrame:
    """Every blackout period of every series as an inclusive date range."""
    return periods_of(flag_days(whole_series(fact), SERIES_KEY, factor), SERIES_KEY)


def peak_blackout_price(fact: DataFrame, factor=BLACKOUT_FACTOR) -> DataFrame:
    """Highest flagged fare of every series; NULL when no day is flagged."""
    return (
        flag_days(whole_series(fact), SERIES_KEY, factor)
        .groupBy(*SERIES_KEY)
        .agg(F.max(F.when(F.col("is_blackout"), F.col("fare"))).alias("peak_price"))
    )


def avg_excluding_blackout(fact: DataFrame, factor=BLACKOUT_FACTOR) -> DataFrame:
    """Mean fare of the unflagged days of every series."""
    return (
        flag_days(whole_series(fact), SERIES_KEY, factor)
        .groupBy(*SERIES_KEY)
        .agg(F.avg(F.when(~F.col("is_blackout"), F.col("fare"))).alias("avg_price_excluding_blackout"))
    )


def _period(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start_date"), end.alias("end_date"))


def insights_of(flagged: DataFrame, key: list[str], order: str = "dept_date") -> DataFrame:
    """One insights row per key: periods (ascending), peak flagged fare, mean unflagged fare.

    Both aggregations group by a superset of ``key`` after a window
    partitioned by ``key``, so Spark adds no shuffle beyond the window's.
    The period list of a key holds at most one entry per two of its rows.
    """
    runs = label_runs(flagged, key, order)
    per_run = runs.groupBy(*key, "run").agg(
        F.min(F.when(F.col("is_blackout"), F.col(order))).alias("start_date"),
        F.max(F.when(F.col("is_blackout"), F.col(order))).alias("end_date"),
        F.max(F.when(F.col("is_blackout"), F.col("fare"))).alias("peak"),
        F.sum(F.when(~F.col("is_blackout"), F.col("fare"))).alias("calm_sum"),
        F.count(F.when(~F.col("is_blackout"), F.lit(1))).alias("calm_days"),
    )
    empty = F.array().cast(T.ArrayType(INSIGHT_PERIOD))
    return per_run.groupBy(*key).agg(
        F.coalesce(
            F.array_sort(
                F.collect_list(
                    F.when(F.col("start_date").isNotNull(), _period(F.col("start_date"), F.col("end_date")))
                )
            ),
            empty,
        ).alias("blackout_periods"),
        F.max("peak").alias("peak_price"),
        F.try_divide(F.sum("calm_sum"), F.sum("calm_days")).alias("avg_price_excluding_blackout"),
    )


def route_insights(fact: DataFrame, factor=BLACKOUT_FACTOR) -> DataFrame:
    """Blackout periods, peak blackout fare and typical fare of every series."""
    return insights_of(flag_days(whole_series(fact), SERIES_KEY, factor), SERIES_KEY)


def fare_calendar(fact: DataFrame, sentinel: str = SENTINEL_DATE) -> DataFrame:
    """Lowest fare per directed route, cabin and departure date across airlines.

    Each airline's series is first reduced to its daily lowest fare; the
    cheapest airline of a day is then a top-1 per route, cabin and date
    (lowest fare, then smallest airline id). ``airlines`` counts the airlines
    priced that day, which bounds the window.
    """
    days = daily_lowest_fare(fact, sentinel)
    key = ["dept_arpt_id", "arrv_arpt_id", "cabin_id", "dept_date"]
    day = Window.partitionBy(*key)
    ranked = days.withColumn("airlines", F.count(F.lit(1)).over(day)).withColumn(
        "_rank", F.row_number().over(day.orderBy("fare", "airline_id"))
    )
    return ranked.where("_rank = 1").select(*key, F.col("fare").alias("lowest_fare"), "airline_id", "airlines")


def fare_movement(fact: DataFrame, sentinel: str = SENTINEL_DATE) -> DataFrame:
    """How each trip's lowest fare moved between consecutive sample days.

    A trip is one series and departure date; per sample day it keeps the
    lowest positive fare. The window runs over one trip's sample days, so
    it is bounded by the days a trip was sampled.
    """
    dept_date = F.to_date(F.col("dept_datetime"))
    keep = (F.col("fare") > 0) & (dept_date != F.lit(sentinel).cast("date")) & F.col("sample_datetime").isNotNull()
    for c in SERIES_KEY:
        keep = keep & F.col(c).isNotNull()
    per_sample = (
        fact.where(keep)
        .groupBy(*SERIES_KEY, dept_date.alias("dept_date"), F.to_date("sample_datetime").alias("sample_date"))
        .agg(F.min("fare").alias("fare"))
    )
    w = Window.partitionBy(*SERIES_KEY, "dept_date").orderBy("sample_date")
    return (
        per_sample.withColumn("prev_sample_date", F.lag("sample_date").over(w))
        .withColumn("prev_fare", F.lag("fare").over(w))
        .withColumn("change", F.col("fare") - F.col("prev_fare"))
    )
