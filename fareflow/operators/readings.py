"""Price readings: replay removal, date repair, cutoffs and the date grid.

A *reading* is one page visit of a search request at one step (step 1 is
one day before the seed date). Readings arrive with replays (rows with the
same ``seq`` are copies) and may repeat a step; the lowest ``seq`` of a
step counts.

Date repair. Per request, in step order, with ``L`` the last resolved date:
a step whose departure and return texts parse, and whose departure differs
from ``L``, keeps its dates (``date_ok``); any other step falls back to
``L`` minus one day (the run day when ``L`` is empty, which only happens at
the first step) and returns the same day. Either way ``L`` becomes the
step's departure. The rule looks recursive, since a fallback feeds later
steps, but it has a closed form that plain window functions compute:

* with ``p`` the step's position and ``v = day(d) + p``, the state
  ``L + p`` only changes at accepted steps, where it becomes their ``v``;
* a parsable step is rejected exactly when its ``v`` is one more than the
  state, so between consecutive parsable steps with ``delta = v - v_prev``
  a step is accepted outright when ``delta`` is neither 0 nor 1, and
  otherwise flips the previous step's decision when ``delta = 1`` and
  copies it when ``delta = 0``;
* hence each segment of parsable steps (started by the first one or by a
  ``delta`` outside {0, 1}) decides by the parity of its ``delta = 1``
  count, and dates follow from the last accepted step.

Everything is a window partitioned by request id: codegen'd, streaming
within a request, and no request's steps are gathered into an array. The
cutoffs (a failed step on the run day; three failed steps in a row) are
window aggregates over the same partitions, so no further shuffle occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.dates import parse_reading_date
from fareflow.functions.prices import lowest_observed_price, parse_price_label
from fareflow.operators.lookups import distinct_requests
from fareflow.schemas import QUOTE_NAMES

FAILURE_LIMIT = 3
HORIZON_DAYS = 350

# What a request asked for, copied to each of its readings.
REQUEST_FIELDS = ["airline_id", "depart", "arrive", "cabin"]


def dedupe_replayed_quotes(quotes: DataFrame) -> DataFrame:
    """One row per seq with all its columns and the number of replayed copies.

    Rows sharing a seq are identical, so any copy will do; the minimum is
    taken to stay repeatable. Map-side partial aggregation collapses replays
    before the shuffle, so a heavily replayed batch costs little.
    """
    rest = [c for c in QUOTE_NAMES if c != "seq"]
    return (
        quotes.groupBy("seq")
        .agg(F.min(F.struct(*rest)).alias("r"), F.count(F.lit(1)).alias("n"))
        .select("seq", *[F.col(f"r.{c}").alias(c) for c in rest], (F.col("n") - 1).alias("copies"))
    )


def first_per_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` value of each key.

    Written as ``row_number() = 1`` so that Spark adds a partial group limit
    before the shuffle: each task keeps one row per key, so a key with many
    rows (replayed copies, a hot load key) never reaches one task whole.
    """
    w = Window.partitionBy(*key).orderBy(order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def readings_per_step(readings: DataFrame) -> DataFrame:
    """One reading per (request_id, step): the one with the lowest seq.

    This also removes replays, since copies share their seq.
    """
    return first_per_key(readings, ["request_id", "step"], "seq")


def parse_reading_dates(quotes: DataFrame) -> DataFrame:
    """Departure and return dates parsed from the raw texts, one row per seq."""
    return quotes.select("seq", "dept_date_raw", "return_date_raw").dropDuplicates(["seq"]).select(
        "seq",
        parse_reading_date(F.col("dept_date_raw")).alias("dept_date"),
        parse_reading_date(F.col("return_date_raw")).alias("return_date"),
    )


def parse_price_labels(quotes: DataFrame, strip_separators: bool = False) -> DataFrame:
    """Both price labels as whole US dollars, one row per seq."""
    return quotes.select("seq", "first_label", "second_label").dropDuplicates(["seq"]).select(
        "seq",
        parse_price_label(F.col("first_label"), strip_separators).alias("first_fare"),
        parse_price_label(F.col("second_label"), strip_separators).alias("second_fare"),
    )


def observed_price(first_label: Column, second_label: Column, strip_separators: bool = False) -> tuple[Column, Column]:
    return lowest_observed_price(
        parse_price_label(first_label, strip_separators), parse_price_label(second_label, strip_separators)
    )


def lowest_observed_prices(quotes: DataFrame, strip_separators: bool = False) -> DataFrame:
    """The lower of each reading's two prices, or 0 with ``price_ok`` false."""
    fare, ok = observed_price(F.col("first_label"), F.col("second_label"), strip_separators)
    return quotes.select("seq", "first_label", "second_label").dropDuplicates(["seq"]).select(
        "seq", fare.alias("fare"), ok.alias("price_ok")
    )


def _day_number(date: Column) -> Column:
    return F.unix_date(date)


def repaired_steps(readings: DataFrame) -> DataFrame:
    """One row per (request_id, step) with repaired dates and both cutoff steps.

    Columns: request_id, step, seq, nav_ok, sample_date, first_label,
    second_label, dept_date, return_date, date_ok, the request's airline_id,
    depart, arrive and cabin, ``stop_fail`` (the step
    completing the first run of three failed steps, on every row of the
    request) and ``stop_today`` (the first failed step dated on the run day).
    """
    steps = readings_per_step(readings).select(
        "request_id", "step", "seq", "nav_ok", "sample_date", "first_label", "second_label", *REQUEST_FIELDS,
        parse_reading_date(F.col("dept_date_raw")).alias("d"),
        parse_reading_date(F.col("return_date_raw")).alias("r"),
    )
    w = Window.partitionBy("request_id").orderBy("step")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    good = F.col("d").isNotNull() & F.col("r").isNotNull()
    s = (
        steps.withColumn("_p", F.row_number().over(w))
        .withColumn("_s1", F.first("sample_date").over(upto))
        .withColumn("_v", F.when(good, _day_number(F.col("d")) + F.col("_p")))
        .withColumn("_prev", F.last("_v", ignorenulls=True).over(before))
    )
    delta = F.col("_v") - F.col("_prev")
    reset = good & (F.col("_prev").isNull() | ~delta.isin(0, 1))
    first_rejected = (F.col("_p") > 1) & (F.col("_v") == _day_number(F.col("_s1")) + 2)
    s = (
        s.withColumn("_reset", reset)
        .withColumn("_start_rej", F.when(reset, F.col("_prev").isNull() & first_rejected))
        .withColumn("_seg", F.sum(F.col("_reset").cast("int")).over(upto))
    )
    ws = Window.partitionBy("request_id", "_seg").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips = F.sum(F.when(good & ~F.col("_reset") & (delta == 1), 1).otherwise(0)).over(ws)
    s = s.withColumn("_flips", flips).withColumn("_seg_rej", F.first("_start_rej", ignorenulls=True).over(ws))
    # Rejected exactly when the segment's start decision and the parity of its flips differ.
    rejected = F.col("_seg_rej") != (F.col("_flips") % 2 == 1)
    s = (
        s.withColumn("date_ok", F.coalesce(good & ~rejected, F.lit(False)))
        .withColumn("_j", F.last(F.when(F.col("date_ok"), F.col("_p")), ignorenulls=True).over(upto))
        .withColumn("_dj", F.last(F.when(F.col("date_ok"), F.col("d")), ignorenulls=True).over(upto))
    )
    dept = (
        F.when(F.col("date_ok"), F.col("d"))
        .when(F.col("_j").isNotNull(), F.date_sub("_dj", (F.col("_p") - F.col("_j")).cast("int")))
        .otherwise(F.date_sub("_s1", (F.col("_p") - 1).cast("int")))
    )
    s = s.withColumn("dept_date", dept).withColumn(
        "return_date", F.when(F.col("date_ok"), F.col("r")).otherwise(F.col("dept_date"))
    )
    whole = Window.partitionBy("request_id")
    three = w.rowsBetween(-(FAILURE_LIMIT - 1), Window.currentRow)
    failed_run = F.sum(F.when(F.col("nav_ok"), 0).otherwise(1)).over(three) >= FAILURE_LIMIT
    s = s.withColumn("_fail_end", F.when(failed_run, F.col("step")))
    on_run_day = ~F.col("nav_ok") & (F.col("dept_date") == F.col("sample_date"))
    return s.select(
        "request_id", "step", "seq", "nav_ok", "sample_date", "first_label", "second_label",
        "dept_date", "return_date", "date_ok", *REQUEST_FIELDS,
        F.min("_fail_end").over(whole).alias("stop_fail"),
        F.min(F.when(on_run_day, F.col("step"))).over(whole).alias("stop_today"),
    )


def request_attributes(readings: DataFrame) -> DataFrame:
    """One row per request of some readings or repaired steps: airline, route codes, cabin (equal on all of them)."""
    return readings.groupBy("request_id").agg(*[F.min(c).alias(c) for c in REQUEST_FIELDS])


def repair_departure_dates(readings: DataFrame) -> DataFrame:
    return repaired_steps(readings).select("request_id", "step", "dept_date", "return_date", "date_ok")


def _cutoff(steps: DataFrame, stop: str) -> DataFrame:
    before = F.col("nav_ok") & (F.col(stop).isNull() | (F.col("step") < F.col(stop)))
    return steps.groupBy("request_id").agg(
        F.min(stop).alias("stop_step"), F.count(F.when(before, 1)).alias("kept_steps")
    )


def cutoff_at_today(readings: DataFrame) -> DataFrame:
    """Per request, the first failed step whose date is the run day, and good steps before it."""
    return _cutoff(repaired_steps(readings), "stop_today")


def cutoff_after_failures(readings: DataFrame) -> DataFrame:
    """Per request, the step completing the first three failures in a row, and good steps before it."""
    return _cutoff(repaired_steps(readings), "stop_fail")


def distinct_dates_per_request(readings: DataFrame) -> DataFrame:
    """Distinct repaired departure dates of each request's good steps, with the first step."""
    steps = repaired_steps(readings).where("nav_ok")
    return steps.groupBy("request_id", "dept_date").agg(
        F.min("step").alias("first_step"), F.count(F.lit(1)).alias("readings")
    )


def expand_date_grid(requests: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Trip dates to price for each request, stepping back a day at a time.

    Offsets run from 1 to the horizon and stop at the run day, so the
    sequence is bounded before it is exploded (no rows made to be dropped).
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    reqs = distinct_requests(requests).select("request_id", "seed_depart", "seed_return", "sample_date")
    last = F.least(F.lit(horizon), F.datediff("seed_depart", "sample_date"))
    return (
        reqs.where(last >= 1)
        .select("request_id", "seed_depart", "seed_return", F.explode(F.sequence(F.lit(1), last)).alias("step"))
        .select(
            "request_id",
            F.col("step").cast("int").alias("step"),
            F.date_sub("seed_depart", F.col("step")).alias("dept_date"),
            F.date_sub("seed_return", F.col("step")).alias("return_date"),
        )
    )


def first_reading_of_each_date(steps: DataFrame) -> DataFrame:
    """Keep a step only if no earlier step of the request gave the same date.

    ``steps`` must already be partitioned by request id (as ``repaired_steps``
    output is), so this window adds a sort but no shuffle.
    """
    w = Window.partitionBy("request_id", "dept_date").orderBy("step")
    return steps.withColumn("_nth", F.row_number().over(w)).where(F.col("_nth") == 1).drop("_nth")
