"""Fact queries compared with their SQL statements, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_connect
from fareflow.operators import fact as fo
from fareflow.operators import series as so
from fareflow.plans import reports as rp
from fareflow.schemas import FACT_SCHEMA, SERIES_KEY
from fareflow.sources.tables import read_table

CASES = [
    ("avg_fare_by_route", rp.avg_fare_by_route, rp.AVG_FARE_BY_ROUTE_SQL),
    ("daily_lowest_fare", rp.daily_lowest_fare, rp.DAILY_LOWEST_FARE_SQL),
    ("route_mean_price", rp.route_mean_price, rp.ROUTE_MEAN_PRICE_SQL),
    ("flag_blackout", rp.flag_blackout, rp.FLAG_BLACKOUT_SQL),
    ("peak_blackout_price", rp.peak_blackout_price, rp.PEAK_BLACKOUT_PRICE_SQL),
    ("avg_excluding_blackout", rp.avg_excluding_blackout, rp.AVG_EXCLUDING_BLACKOUT_SQL),
    ("blackout_periods", rp.blackout_periods, rp.BLACKOUT_PERIODS_SQL),
    ("sort_series_by_date", rp.sort_series_by_date, rp.SORT_SERIES_BY_DATE_SQL),
    ("route_insights", rp.route_insights, rp.ROUTE_INSIGHTS_SQL),
    ("filter_fare_band", rp.filter_fare_band, rp.FILTER_FARE_BAND_SQL),
    ("filter_route", rp.filter_route, rp.FILTER_ROUTE_SQL),
    ("drop_sentinel_dates", rp.drop_sentinel_dates, rp.DROP_SENTINEL_DATES_SQL),
    ("format_midnight", rp.format_midnight, rp.FORMAT_MIDNIGHT_SQL),
    ("max_fare_id", rp.max_fare_id, rp.MAX_FARE_ID_SQL),
    ("saturated_zones", rp.saturated_zones, rp.SATURATED_ZONES_SQL),
    ("fact_load_key_duplicates", rp.fact_load_key_duplicates, rp.FACT_LOAD_KEY_DUPLICATES_SQL),
    ("fare_id_collisions", rp.fare_id_collisions, rp.FARE_ID_COLLISIONS_SQL),
    ("mislabelled_cabin_rows", rp.mislabelled_cabin_rows, rp.MISLABELLED_CABIN_ROWS_SQL),
    ("unknown_zone_fares", rp.unknown_zone_fares, rp.UNKNOWN_ZONE_FARES_SQL),
    ("fare_calendar", rp.fare_calendar, rp.FARE_CALENDAR_SQL),
    ("fare_movement", rp.fare_movement, rp.FARE_MOVEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck_connect(data_dir), sql)


def fact_rows(spark, rows):
    """Fact rows from (airline, dept, arrv, cabin, date, fare) tuples; other columns NULL."""
    full = []
    for a, d, r, c, day, fare in rows:
        rec = {f.name: None for f in FACT_SCHEMA.fields}
        rec.update(
            airline_id=a,
            dept_arpt_id=d,
            arrv_arpt_id=r,
            cabin_id=c,
            dept_datetime=None if day is None else dt.datetime.combine(day, dt.time()),
            fare=fare,
            id=1,
        )
        full.append(tuple(rec[f.name] for f in FACT_SCHEMA.fields))
    return spark.createDataFrame(full, FACT_SCHEMA)


def series_of(fares, start=dt.date(2025, 1, 1)):
    return [(1, 10, 20, 1, None if f is None else start + dt.timedelta(days=i), f) for i, f in enumerate(fares)]


def day(n):
    return dt.date(2025, 1, n)


@pytest.mark.parametrize(
    "fares,periods,peak,calm",
    [
        ([100, 100, 200, 220, 100, 100, 230], [(3, 4), (7, 7)], 230, 100.0),
        ([300, 100, 100, 100], [(1, 1)], 300, 100.0),
        ([100, 100, 100], [], None, 100.0),
        ([80, 120], [], None, 100.0),
        ([42, 42, 56], [], None, 140 / 3),
    ],
)
def test_blackout_cases(spark, fares, periods, peak, calm):
    fact = fact_rows(spark, series_of(fares))
    row = so.route_insights(fact).collect()[0]
    assert [(p.start_date.day, p.end_date.day) for p in row.blackout_periods] == periods
    assert row.peak_price == peak
    assert row.avg_price_excluding_blackout == pytest.approx(calm)
    # Reversing the input changes nothing.
    rev = fact_rows(spark, list(reversed(series_of(fares))))
    assert so.route_insights(rev).collect()[0].blackout_periods == row.blackout_periods


def test_missing_price_breaks_run_but_missing_date_does_not(spark):
    rows = series_of([100, 100, 100, 300, None, 300])
    got = so.blackout_periods(fact_rows(spark, rows)).orderBy("period_no").collect()
    # A NULL fare is no price, so the row is dropped and day 5 is missing: one run 4-6.
    assert [(r.start_date.day, r.end_date.day, r.days) for r in got] == [(4, 6, 2)]
    # With day 5 present and unflagged, the run breaks.
    rows[4] = (1, 10, 20, 1, day(5), 100)
    got = so.blackout_periods(fact_rows(spark, rows)).orderBy("period_no").collect()
    assert [(r.start_date.day, r.end_date.day) for r in got] == [(4, 4), (6, 6)]


def test_fare_band_and_rounding(spark):
    rows = [(1, 10, 20, 1, day(1), f) for f in [0, 50, 51, 17999, 18000, None]]
    got = fo.avg_fare_by_route(fact_rows(spark, rows)).collect()
    assert got[0].avg_fare == Decimal("9025.00")
    rows = [(1, 10, 20, 1, day(i + 1), 100) for i in range(7)] + [(1, 10, 20, 1, day(9), 101)]
    assert fo.avg_fare_by_route(fact_rows(spark, rows)).collect()[0].avg_fare == Decimal("100.13")
    # An exact half cent rounds up: 100.5 stays 100.50.
    rows = [(1, 10, 20, 1, day(1), 100), (1, 10, 20, 1, day(2), 101)]
    assert fo.avg_fare_by_route(fact_rows(spark, rows)).collect()[0].avg_fare == Decimal("100.50")


def test_null_key_is_a_group(spark):
    rows = [(None, 10, 20, 1, day(1), 100), (None, 10, 20, 1, day(2), 200)]
    got = fo.avg_fare_by_route(fact_rows(spark, rows)).collect()
    assert len(got) == 1 and got[0].airline_id is None and got[0].avg_fare == Decimal("150.00")


def test_saturation_is_strict(spark):
    rows = [(1, 10, 20, 1, day(1), 100)] * 1000
    fact = fact_rows(spark, rows).withColumn("zone_id", F.lit(7).cast("bigint"))
    more = fact.unionByName(fact.limit(1).withColumn("zone_id", F.lit(8).cast("bigint")))
    more = more.unionByName(fact.withColumn("zone_id", F.lit(8).cast("bigint")))
    got = {r.zone_id for r in fo.saturated_zones(more).collect()}
    assert got == {8}


def test_max_id_of_empty_fact(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert fo.max_fare_id(empty).collect()[0].max_id == 0


def test_series_windows_stay_partitioned(spark, sf001):
    plan = rp.route_insights(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert set(SERIES_KEY) <= set(rp.route_insights(spark, sf001).columns)


def test_tasks_of_series_grow_with_the_fact(spark, sf0001, monkeypatch):
    fact = read_table(spark, sf0001, "flight_availability")
    want = so.route_insights(fact).collect()
    monkeypatch.setattr(so, "ROWS_PER_TASK", 100)
    assert so.whole_series(fact).rdd.getNumPartitions() > fact.count() // 100
    assert sorted(so.route_insights(fact).collect(), key=str) == sorted(want, key=str)
