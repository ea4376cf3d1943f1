"""The readings and load path against SQL, a plain-Python model and hand cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_connect, norm
from fareflow.operators import readings as rd
from fareflow.plans import loading as lp
from fareflow.schemas import CANDIDATE_NAMES, FACT_NAMES, SCHEMAS
from fareflow.sources.tables import read_table
from model import LoadModel, lowest_price, parse_date, parse_price

SQL_CASES = [
    ("dedupe_replayed_quotes", lp.dedupe_replayed_quotes, lp.DEDUPE_REPLAYED_QUOTES_SQL),
    ("parse_dates", lp.parse_dates, lp.PARSE_DATES_SQL),
    ("parse_price_label", lp.parse_price_label, lp.PARSE_PRICE_LABEL_SQL),
    ("lowest_observed_price", lp.lowest_observed_price, lp.LOWEST_OBSERVED_PRICE_SQL),
    ("expand_date_grid", lp.expand_date_grid, lp.EXPAND_DATE_GRID_SQL),
    ("split_rejects", lp.split_rejects, lp.SPLIT_REJECTS_SQL),
    ("run_status_summary", lp.run_status_summary, lp.RUN_STATUS_SUMMARY_SQL),
    ("repair_departure_dates", lp.repair_departure_dates, lp.REPAIR_DEPARTURE_DATES_SQL),
    ("cutoff_at_today", lp.cutoff_at_today, lp.CUTOFF_AT_TODAY_SQL),
    ("cutoff_after_failures", lp.cutoff_after_failures, lp.CUTOFF_AFTER_FAILURES_SQL),
    ("distinct_dates_per_request", lp.distinct_dates_per_request, lp.DISTINCT_DATES_PER_REQUEST_SQL),
    ("normalise_quotes_job", lp.normalise_quotes_job, lp.NORMALISE_QUOTES_JOB_SQL),
    ("first_write_wins", lp.first_write_wins, lp.FIRST_WRITE_WINS_SQL),
    ("insert_if_absent", lp.insert_if_absent, lp.INSERT_IF_ABSENT_SQL),
    ("assign_fare_ids", lp.assign_fare_ids, lp.ASSIGN_FARE_IDS_SQL),
    ("count_existing_keys", lp.count_existing_keys, lp.COUNT_EXISTING_KEYS_SQL),
    ("inserted_rows_per_route", lp.inserted_rows_per_route, lp.INSERTED_ROWS_PER_ROUTE_SQL),
    ("request_step_outcomes", lp.request_step_outcomes, lp.REQUEST_STEP_OUTCOMES_SQL),
    ("build_fare_rows", lp.build_fare_rows, lp.BUILD_FARE_ROWS_SQL),
    ("request_insights", lp.request_insights, lp.REQUEST_INSIGHTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck_connect(data_dir), sql)


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def loaded(spark, request):
    data_dir = request.getfixturevalue(request.param)
    t = {n: _rows(read_table(spark, data_dir, n)) for n in
         ["quotes", "airports", "airlines", "cabins", "currencies", "zone_airports"]}
    fact = _rows(read_table(spark, data_dir, "flight_availability").select("id", "dept_datetime", "dept_arpt_id", "arrv_arpt_id", "cabin_id"))
    model = LoadModel(t["quotes"], t["airports"], t["airlines"], t["cabins"], t["currencies"], t["zone_airports"], fact)
    return data_dir, model


def _bag(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def test_repair_matches_model(spark, loaded):
    data_dir, m = loaded
    got = _bag(_rows(lp.repair_departure_dates(spark, data_dir)), ["request_id", "step", "dept_date", "return_date", "date_ok"])
    want = _bag(
        [dict(s, request_id=rid) for rid, out in m.steps.items() for s in out],
        ["request_id", "step", "dept_date", "return_date", "date_ok"],
    )
    assert got == want


def test_cutoffs_match_model(spark, loaded):
    data_dir, m = loaded
    for query, stops in [(lp.cutoff_at_today, m.stop_today), (lp.cutoff_after_failures, m.stop_fail)]:
        got = {r["request_id"]: (r["stop_step"], r["kept_steps"]) for r in _rows(query(spark, data_dir))}
        want = {}
        for rid, out in m.steps.items():
            stop = stops[rid]
            want[rid] = (stop, sum(1 for s in out if s["nav_ok"] and (stop is None or s["step"] < stop)))
        assert got == want


def test_distinct_dates_match_model(spark, loaded):
    data_dir, m = loaded
    got = _bag(_rows(lp.distinct_dates_per_request(spark, data_dir)), ["request_id", "dept_date", "first_step", "readings"])
    acc = {}
    for rid, out in m.steps.items():
        for s in out:
            if s["nav_ok"]:
                k = (rid, s["dept_date"])
                first, n = acc.get(k, (s["step"], 0))
                acc[k] = (min(first, s["step"]), n + 1)
    want = Counter((k[0], k[1], v[0], v[1]) for k, v in acc.items())
    assert got == want


def test_normalise_and_load_match_model(spark, loaded):
    data_dir, m = loaded
    assert _bag(_rows(lp.normalise_quotes_job(spark, data_dir)), CANDIDATE_NAMES) == _bag(m.candidates, CANDIDATE_NAMES)
    assert _bag(_rows(lp.first_write_wins(spark, data_dir)), CANDIDATE_NAMES) == _bag(m.winners, CANDIDATE_NAMES)
    assert _bag(_rows(lp.insert_if_absent(spark, data_dir)), CANDIDATE_NAMES) == _bag(m.inserted, CANDIDATE_NAMES)
    got_ids = {(r["request_id"], r["step"]): r["id"] for r in _rows(lp.assign_fare_ids(spark, data_dir))}
    assert got_ids == m.ids


def test_outcomes_match_model(spark, loaded):
    data_dir, m = loaded
    got = {r["request_id"]: r for r in _rows(lp.request_step_outcomes(spark, data_dir))}
    assert set(got) == set(m.steps)
    for rid, out in m.steps.items():
        mine = [c for c in m.candidates if c["request_id"] == rid]
        r = got[rid]
        assert r["steps"] == len(out)
        assert r["failed_steps"] == sum(1 for s in out if not s["nav_ok"])
        assert r["rows_kept"] == len(mine)
        assert r["price_failures"] == sum(1 for c in mine if not c["price_ok"])
        assert r["date_fallbacks"] == sum(1 for c in mine if not c["date_ok"])
        t, f = m.stop_today[rid], m.stop_fail[rid]
        want = ("rejected" if m.status[rid] == "rejected" else
                "today" if t is not None and (f is None or f > t) else "failures" if f is not None else "end")
        assert r["stop_reason"] == want
    counts = {r["request_id"]: r["rows_inserted"] for r in _rows(lp.inserted_rows_per_route(spark, data_dir))}
    want = Counter(c["request_id"] for c in m.inserted)
    assert counts == {rid: want.get(rid, 0) for rid in m.steps}


def test_count_existing_keys_matches_model(spark, loaded):
    data_dir, m = loaded
    got = {(r["request_id"], r["step"]): r["existing"] for r in _rows(lp.count_existing_keys(spark, data_dir))}
    stored = Counter((f["dept_datetime"], f["dept_arpt_id"], f["arrv_arpt_id"], f["cabin_id"]) for f in m.fact)
    want = {
        (c["request_id"], c["step"]): stored.get(
            (dt.datetime.combine(c["dept_date"], dt.time()), c["dept_arpt_id"], c["arrv_arpt_id"], c["cabin_id"]), 0
        )
        for c in m.candidates
    }
    assert got == want


def test_build_fare_rows_columns(spark, sf001):
    df = lp.build_fare_rows(spark, sf001)
    assert df.columns == FACT_NAMES
    r = df.first()
    assert r.fare_class == "2301" and r.flight_number1 == 1 and r.intl_economy_lowest_avail == 1
    assert r.id is None and r.aircraft is None and r.executive_fare == 0
    assert r.operating_airline1 == r.airline_name


@pytest.mark.parametrize(
    "a,b,fare,ok",
    [
        ("412 US dollars", "399 US dollars", 399, True),
        ("412.99 US dollars", "500 US dollars", 412, True),
        ("412 US dollars", None, 0, False),
        ("1,234 US dollars", "1,200 US dollars", 0, False),
        ("unavailable", "399 US dollars", 0, False),
    ],
)
def test_price_cases(spark, a, b, fare, ok):
    assert lowest_price(a, b) == (fare, ok)
    df = spark.createDataFrame([(1, a, b)], "seq bigint, first_label string, second_label string")
    r = rd.lowest_observed_prices(df).first()
    assert (r.fare, r.price_ok) == (fare, ok)


def test_separator_option(spark):
    df = spark.createDataFrame([(1, "1,234 US dollars", " 7 US dollars ")], "seq bigint, first_label string, second_label string")
    r = rd.parse_price_labels(df, strip_separators=True).first()
    assert (r.first_fare, r.second_fare) == (1234, 7) and parse_price("1,234 US dollars", True) == 1234


def test_date_formats(spark):
    texts = ["2025-02-05", " 2025-02-05 00:00:00 ", "05-02-2025", "2025-02-30", "", None, "2025/02/05", "1900-01-01",
             "2025-02-05 25:00:00"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "seq bigint, dept_date_raw string, return_date_raw string")
    got = {r.seq: r.dept_date for r in rd.parse_reading_dates(df).collect()}
    assert got == {i: parse_date(t) for i, t in enumerate(texts)}
    assert got[0] == got[1] == got[2] == dt.date(2025, 2, 5) and got[3] is None and got[7] == dt.date(1900, 1, 1)


def _readings(spark, rows, sample=dt.date(2025, 2, 5)):
    """Readings of one made-up request from (step, nav_ok, dept text, return text)."""
    data = [
        (i + 1, 7, step, ok, 1, "AAA", "BBB", "Economy", sample, None, d, r, "100 US dollars", "100 US dollars")
        for i, (step, ok, d, r) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMAS["quotes"])


def test_repair_cases(spark):
    rows = [(1, True, "2025-11-18", "2025-11-25"), (2, True, None, None), (3, True, "2025-11-17", "2025-11-24"),
            (4, True, "2025-11-15", "2025-11-22"), (5, True, "2025-11-15", "2025-11-22")]
    got = [r.dept_date.day for r in rd.repair_departure_dates(_readings(spark, rows)).orderBy("step").collect()]
    assert got == [18, 17, 16, 15, 14]
    rows = [(1, True, None, None), (2, True, None, None)]
    got = [r.dept_date for r in rd.repair_departure_dates(_readings(spark, rows)).orderBy("step").collect()]
    assert got == [dt.date(2025, 2, 5), dt.date(2025, 2, 4)]


def test_cutoff_cases(spark):
    rows = [(1, True, "2025-02-06", "2025-02-13"), (2, False, "2025-02-05", "2025-02-12"), (3, True, "2025-02-04", "2025-02-11")]
    r = rd.cutoff_at_today(_readings(spark, rows)).first()
    assert (r.stop_step, r.kept_steps) == (2, 1)
    pattern = [True, False, False, True, False, False, False, True]
    rows = [(i + 1, ok, f"2025-03-{20 - i:02d}", f"2025-03-{27 - i:02d}") for i, ok in enumerate(pattern)]
    r = rd.cutoff_after_failures(_readings(spark, rows)).first()
    assert (r.stop_step, r.kept_steps) == (7, 2)


def ig_types():
    from fareflow.schemas import CANDIDATE_COLUMNS

    return CANDIDATE_COLUMNS


def test_date_grid_stops_at_the_run_day(spark):
    reqs = spark.createDataFrame(
        [(1, "u", "AAA", "BBB", "Economy", 1, dt.date(2025, 2, 8), dt.date(2025, 2, 15), dt.date(2025, 2, 5)),
         (1, "u", "AAA", "BBB", "Economy", 1, dt.date(2025, 2, 8), dt.date(2025, 2, 15), dt.date(2025, 2, 5)),
         (2, "u", "AAA", "BBB", "Economy", 1, dt.date(2025, 2, 5), dt.date(2025, 2, 9), dt.date(2025, 2, 5))],
        SCHEMAS["search_requests"],
    )
    got = [(r.request_id, r.step, r.dept_date.day, r.return_date.day) for r in rd.expand_date_grid(reqs).orderBy("step").collect()]
    assert got == [(1, 1, 7, 14), (1, 2, 6, 13), (1, 3, 5, 12)]
    assert [r.step for r in rd.expand_date_grid(reqs, horizon=2).collect()] == [1, 2]


def test_midnight_text_ignores_time_of_day(spark):
    from fareflow.functions.dates import format_midnight

    df = spark.createDataFrame([(dt.datetime(2025, 2, 5, 13, 45, 10),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(format_midnight(F.col("t"))).collect()] == ["2025-02-05 00:00:00", None]


def test_request_insights_match_model(spark, loaded):
    data_dir, m = loaded
    got = {r.request_id: r for r in lp.request_insights(spark, data_dir).collect()}
    want = {}
    by_req = {}
    for c in m.candidates:
        if c["fare"] > 0:
            by_req.setdefault(c["request_id"], []).append(c)
    for rid, rows in by_req.items():
        rows.sort(key=lambda c: c["dept_date"])
        n, s = len(rows), sum(c["fare"] for c in rows)
        flags = [5 * c["fare"] * n > 6 * s for c in rows]
        periods, start = [], None
        for c, f in zip(rows, flags):
            if f and start is None:
                start = c["dept_date"]
            if f:
                end = c["dept_date"]
            if not f and start is not None:
                periods.append((start, end))
                start = None
        if start is not None:
            periods.append((start, end))
        calm = [c["fare"] for c, f in zip(rows, flags) if not f]
        peak = max([c["fare"] for c, f in zip(rows, flags) if f], default=None)
        want[rid] = (periods, peak, sum(calm) / len(calm) if calm else None)
    assert set(got) == set(want)
    for rid, (periods, peak, calm) in want.items():
        r = got[rid]
        assert [(p.start_date, p.end_date) for p in r.blackout_periods] == periods
        assert r.peak_price == peak
        assert r.avg_price_excluding_blackout == pytest.approx(calm)
