"""Operators over the stored fare fact: filters, the average report, audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.dates import format_midnight
from fareflow.functions.prices import mean_cents_expr
from fareflow.schemas import FACT_COLUMNS, FACT_NAMES, LOAD_KEY, SENTINEL_DATE, SERIES_KEY

# Fares outside this open band are treated as misreadings in reports.
FARE_BAND_LOW = 50
FARE_BAND_HIGH = 18000


def filter_fare_band(
    fact: DataFrame,
    airline_id: int | None = None,
    low: int = FARE_BAND_LOW,
    high: int = FARE_BAND_HIGH,
) -> DataFrame:
    """Rows with ``low < fare < high`` (both exclusive), for one airline if given."""
    cond = (F.col("fare") > F.lit(low)) & (F.col("fare") < F.lit(high))
    if airline_id is not None:
        cond = cond & (F.col("airline_id") == F.lit(airline_id))
    return fact.where(cond)


def filter_route(fact: DataFrame, dept_arpt_id: int, arrv_arpt_id: int) -> DataFrame:
    """Rows of one directed route; the reverse direction is not included."""
    return fact.where(
        (F.col("dept_arpt_id") == F.lit(dept_arpt_id)) & (F.col("arrv_arpt_id") == F.lit(arrv_arpt_id))
    )


def drop_sentinel_dates(fact: DataFrame, sentinel: str = SENTINEL_DATE) -> DataFrame:
    """Rows whose departure is not the placeholder date; NULL departures stay."""
    on_sentinel = F.to_date(F.col("dept_datetime")) == F.lit(sentinel).cast("date")
    return fact.where(~F.coalesce(on_sentinel, F.lit(False)))


def avg_fare_by_route(fact: DataFrame, airline_id: int | None = None) -> DataFrame:
    """Mean in-band fare per airline, route and cabin, rounded half up to cents.

    NULL key parts form groups like any other value; repeated rows count
    each time. The mean is computed exactly from the integer sum and count.
    """
    return (
        filter_fare_band(fact, airline_id)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("fare").alias("fare_sum"), F.count("fare").alias("n"))
        .select(*SERIES_KEY, mean_cents_expr("fare_sum", "n").alias("avg_fare"))
    )


def sort_fare_report(report: DataFrame) -> DataFrame:
    """Ascending by the series key with NULLs last, as the report is printed."""
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in SERIES_KEY])


def max_fare_id(fact: DataFrame) -> DataFrame:
    """One row: the largest stored id, or 0 for an empty fact."""
    return fact.agg(F.coalesce(F.max("id"), F.lit(0).cast("bigint")).alias("max_id"))


def format_fact_midnights(fact: DataFrame) -> DataFrame:
    """Sample and departure times as midnight text, one row per fact row."""
    return fact.select(
        "id",
        format_midnight(F.col("sample_datetime")).alias("sample_text"),
        format_midnight(F.col("dept_datetime")).alias("dept_text"),
    )


def saturated_zones(fact: DataFrame, limit: int = 1000) -> DataFrame:
    """Zones holding more than ``limit`` stored rows with an id, over all airlines."""
    return (
        fact.where(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.count("id").alias("stored_rows"))
        .where(F.col("stored_rows") > F.lit(limit))
    )


def fact_load_key_duplicates(fact: DataFrame) -> DataFrame:
    """Load keys stored more than once, with their airline count and fare range."""
    return (
        fact.groupBy(*LOAD_KEY)
        .agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.count_distinct("airline_id").alias("airlines"),
            F.min("fare").alias("min_fare"),
            F.max("fare").alias("max_fare"),
        )
        .where(F.col("stored_rows") > 1)
    )


def fare_id_collisions(fact: DataFrame) -> DataFrame:
    """Ids carried by rows that differ in some column (NULLs compare equal).

    Only ids stored more than once can collide, so those are found first
    from the id column alone (map-side combined), and only their rows are
    compared column by column. When few ids repeat, adaptive execution
    broadcasts them and the full rows of all other ids are never shuffled.
    """
    repeated = fact.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")
    rows = fact.join(repeated, "id", "left_semi")
    variants = rows.groupBy(*FACT_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return (
        variants.groupBy("id")
        .agg(F.sum("copies").alias("stored_rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


def mislabelled_cabin_rows(fact: DataFrame, cabins: DataFrame) -> DataFrame:
    """Counts of rows whose cabin text is not the name of their cabin id.

    Aggregates first, so the join only sees one row per (id, text) pair.
    """
    pairs = fact.groupBy("cabin_id", "search_by_cabin_class").agg(F.count(F.lit(1)).alias("stored_rows"))
    names = cabins.select(F.col("id").alias("cabin_id"), F.col("name"))
    joined = pairs.join(names, "cabin_id", "left")
    differs = F.col("name").isNull() | ~F.coalesce(F.col("search_by_cabin_class") == F.col("name"), F.lit(False))
    # One cabin id could carry two names; the pair is mislabelled unless one matches.
    return (
        joined.groupBy("cabin_id", "search_by_cabin_class")
        .agg(F.max("stored_rows").alias("stored_rows"), F.bool_and(differs).alias("differs"))
        .where("differs")
        .select("cabin_id", "search_by_cabin_class", "stored_rows")
    )


def unknown_zone_fares(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows per airline whose zone is NULL ('null_zone') or not in zones ('unknown_zone')."""
    per_zone = fact.groupBy("airline_id", "zone_id").agg(F.count(F.lit(1)).alias("n"))
    known = zones.select(F.col("id").alias("zone_id")).distinct().withColumn("known", F.lit(True))
    tagged = per_zone.join(known, "zone_id", "left").select(
        "airline_id",
        F.when(F.col("zone_id").isNull(), F.lit("null_zone"))
        .when(F.col("known").isNull(), F.lit("unknown_zone"))
        .alias("reason"),
        "n",
    )
    return (
        tagged.where(F.col("reason").isNotNull())
        .groupBy("airline_id", "reason")
        .agg(F.sum("n").alias("stored_rows"))
    )


def departing_in(fact: DataFrame, months: list[str]) -> DataFrame:
    """Fact rows that may depart in ``months`` ('yyyy-MM'); no months, no rows.

    Parquet skips row groups outside the months' range. If the fact is stored
    by ``dept_month``, only the folders of these months are read.
    """
    if not months:
        return fact.where("false")
    first, after = F.lit(f"{min(months)}-01").cast("date"), F.add_months(F.lit(f"{max(months)}-01").cast("date"), 1)
    dept = F.col("dept_datetime")
    fact = fact.where((dept >= first.cast("timestamp_ntz")) & (dept < after.cast("timestamp_ntz")))
    return fact.where(F.col("dept_month").isin(months)) if "dept_month" in fact.columns else fact


def conform_fact(df: DataFrame) -> DataFrame:
    """The 46 fact columns in stored order and types; missing columns are NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
            for n, t in FACT_COLUMNS
        ]
    )


def union_fare_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate fare batches by column name, keeping repeats.

    Batches from older loaders lack some columns (for example the currency,
    zone and cabin ids); those come out NULL. Never matched by position.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    return conform_fact(merged)
