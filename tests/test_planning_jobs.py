"""Search URLs, page extraction, file sinks and the composed jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_connect
from fareflow.functions import pages
from fareflow.functions.urls import DEFAULT_BASE_URL, request_url, rewrite_cabin_token, search_token
from fareflow.operators import fact as fo
from fareflow.operators import pages as pg
from fareflow.operators import planning as pn
from fareflow.plans import jobs
from fareflow.plans import planning as pp
from fareflow.schemas import FACT_NAMES, LEGACY_MISSING, SCHEMAS
from fareflow.sources import files
from fareflow.sources.tables import read_table

CASES = [
    ("build_search_url", pp.build_search_url, pp.BUILD_SEARCH_URL_SQL),
    ("rewrite_cabin_token", pp.rewrite_cabin_token, pp.REWRITE_CABIN_TOKEN_SQL),
    ("build_search_requests", pp.build_search_requests, pp.BUILD_SEARCH_REQUESTS_SQL),
    ("plan_requests_job", jobs.plan_requests_job, jobs.PLAN_REQUESTS_JOB_SQL),
    ("ingest_quotes_job", jobs.ingest_quotes_job, jobs.INGEST_QUOTES_JOB_SQL),
    ("stage_routes_csv", jobs.stage_routes_csv, jobs.STAGE_ROUTES_CSV_SQL),
    ("fare_report_job", jobs.fare_report_job, jobs.FARE_REPORT_JOB_SQL),
    ("sink_fares_file", jobs.sink_fares_file, jobs.SINK_FARES_FILE_SQL),
    ("extract_page_fields", pp.extract_page_fields, pp.EXTRACT_PAGE_FIELDS_SQL),
    ("ingest_pages_job", jobs.ingest_pages_job, jobs.INGEST_PAGES_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck_connect(data_dir), sql)


def test_form_encoding(spark):
    df = spark.createDataFrame([(1, "CAI", "BAH"), (2, "A*B", "C~D é")], "request_id bigint, depart string, arrive string")
    got = {r.request_id: r.search_url for r in pn.build_search_url(df, "https://x.test/s").collect()}
    assert got[1] == "https://x.test/s?q=CAI+to+BAH&curr=USD"
    assert got[2] == "https://x.test/s?q=A%2AB+to+C~D+%C3%A9&curr=USD"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_request_urls_are_rebuilt(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reqs = read_table(spark, data_dir, "search_requests").dropDuplicates(["request_id"])
    carriers = read_table(spark, data_dir, "airlines").select(F.col("id").alias("airline_id"), "carrier")
    j = reqs.join(carriers, "airline_id")
    token = search_token(F.col("seed_depart"), F.col("seed_return"), F.col("carrier"), F.col("depart"), F.col("arrive"), F.lit("Economy"))
    rebuilt = rewrite_cabin_token(request_url(DEFAULT_BASE_URL, token), F.col("cabin"))
    simple = (F.length("depart") == 3) & (F.length("arrive") == 3) & F.col("cabin").isin("Economy", "Business")
    rows = j.where(simple).select((rebuilt == F.col("url")).alias("same")).collect()
    assert rows and all(r.same for r in rows)


def test_business_rewrite_stays_inside_token(spark):
    url = "https://x.test/SAF?tfs=ABSAFSAF&curr=SAF"
    df = spark.createDataFrame([(url, "Business"), (url, "Economy"), ("https://x.test/?q=SAF", "Business")], "url string, cabin string")
    got = [r[0] for r in df.select(rewrite_cabin_token(F.col("url"), F.col("cabin"))).collect()]
    assert got == ["https://x.test/SAF?tfs=ABSANSAN&curr=SAF", url, "https://x.test/?q=SAF"]


def test_page_fields(spark):
    # Made-up pages for the test: attribute orders, padding, scripts and extra prices.
    pages = [
        (1, '<div data-value=" 2026-04-18 " class="x date-cell"></div><div class="date-cell" data-value="2026-04-28"></div>'
            '<span aria-label="453 US dollars" class="price-chip">453</span><span class="price-chip" aria-label="999 US dollars"></span>'),
        (2, "<script>var s='<div class=\"date-cell\" data-value=\"1999-01-01\">';</script>"
            "<div class='date-cell' data-value='2026-01-02'></div><p class=\"date-cellar\" data-value=\"x\"></p>"),
        (3, '<div class="date-cell" data-value=""></div><span class="price-chip"></span>'),
        (4, '<span title="a > b" class="price-chip" aria-label=" 12 US dollars "></span>'),
    ]
    df = spark.createDataFrame(
        [(s, 7, s, 1, None, h) for s, h in pages], SCHEMAS["quote_pages"]
    )
    got = {r.seq: (r.dept_date_raw, r.return_date_raw, r.label) for r in pg.extract_page_fields(df).collect()}
    assert got[1] == ("2026-04-18", "2026-04-28", "453 US dollars")
    assert got[2] == ("2026-01-02", None, None)
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, " 12 US dollars ")


def test_attributes_are_read_whole(spark):
    # Made-up tags for the test: attribute text inside another value, and a class in other case.
    rows = [
        ("""<td class="date-cell" title="x data-value=9" data-value="2026-01-01">""", "2026-01-01", True),
        ("""<td class="Date-Cell" DATA-VALUE='5'>""", "5", False),
        ("""<td title="a class='date-cell'" data-value=7>""", "7", False),
        ("""<td CLASS="a date-cell b">""", None, True),
    ]
    df = spark.createDataFrame(rows, "tag string, value string, is_date boolean")
    got = df.select(pages.attribute(F.col("tag"), "data-value"), pages.has_class(F.col("tag"), "date-cell")).collect()
    assert [tuple(r) for r in got] == [(value, is_date) for _, value, is_date in rows]


def test_pages_become_readings(spark):
    pages = [
        (1, 5, 1, 1, '<div class="date-cell" data-value="2026-04-18"></div><div class="date-cell" data-value="2026-04-25"></div><span class="price-chip" aria-label="400 US dollars"></span>'),
        (2, 5, 1, 2, '<span class="price-chip" aria-label="390 US dollars"></span>'),
        (3, 5, 2, 2, '<div class="date-cell" data-value="2026-04-17"></div><div class="date-cell" data-value="2026-04-24"></div>'),
        (4, 6, 1, 1, '<span class="price-chip" aria-label="1 US dollars"></span>'),
    ]
    df = spark.createDataFrame([(s, r, st, rd, None, h) for s, r, st, rd, h in pages], SCHEMAS["quote_pages"])
    reqs = spark.createDataFrame(
        [(5, "u", "AAA", "BBB", "Economy", 1, dt.date(2026, 4, 19), dt.date(2026, 4, 26), dt.date(2026, 1, 1))] * 2,
        SCHEMAS["search_requests"],
    )
    got = {(r.request_id, r.step): r for r in pg.readings_from_pages(df, reqs).collect()}
    assert set(got) == {(5, 1), (5, 2)}
    one = got[(5, 1)]
    assert (one.seq, one.first_label, one.second_label, one.dept_date_raw, one.nav_ok) == (1, "400 US dollars", "390 US dollars", "2026-04-18", True)
    two = got[(5, 2)]
    assert (two.first_label, two.second_label, two.dept_date_raw) == (None, None, "2026-04-17")


def test_requests_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="fareflow-csv-")
    rows = [("https://x.test/?a=1,2", "QAX", 'Q"X', "Economy"), ("u2", None, "  QBX ", "")]
    df = spark.createDataFrame(rows, "url string, depart string, arrive string, cabin string")
    files.write_csv(df, f"{folder}/requests")
    back = sorted(files.read_requests_csv(spark, f"{folder}/requests").collect(), key=lambda r: r.url)
    assert back[0] == tuple(rows[0])
    assert back[1].depart is None and back[1].arrive == "  QBX "
    with pytest.raises(Exception):
        files.read_requests_csv(spark, f"{folder}/missing").collect()


def test_union_by_name_with_legacy_batch(spark, sf001):
    fact = read_table(spark, sf001, "flight_availability")
    even = fact.where(F.col("id") % 2 == 0)
    odd = fact.where(F.col("id") % 2 == 1).select(*[c for c in reversed(FACT_NAMES) if c not in LEGACY_MISSING])
    got = fo.union_fare_batches([even, odd])
    assert got.columns == FACT_NAMES
    want = fact.select(
        *[F.when(F.col("id") % 2 == 1, F.lit(None)).otherwise(F.col(c)).cast("bigint").alias(c) if c in LEGACY_MISSING else F.col(c) for c in FACT_NAMES]
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_export_keeps_other_stamps(spark, sf0001):
    root = f"{tempfile.mkdtemp(prefix='fareflow-export-')}/fares"
    fact = read_table(spark, sf0001, "flight_availability")
    first = files.export_fares(fact, root, dt.datetime(2025, 2, 5, 13, 45, 10))
    assert {r.run_stamp for r in first.select("run_stamp").distinct().collect()} == {"20250205_134510"}
    assert first.drop("run_stamp").exceptAll(fact).count() == 0 and fact.exceptAll(first.drop("run_stamp")).count() == 0
    files.export_fares(fact.limit(5), root, dt.datetime(2025, 2, 6, 9, 0, 0))
    again = files.export_fares(fact.limit(3), root, dt.datetime(2025, 2, 5, 13, 45, 10))
    assert again.count() == 3
    stamps = sorted(n for n in os.listdir(root) if n.startswith("run_stamp="))
    assert stamps == ["run_stamp=20250205_134510", "run_stamp=20250206_090000"]
    other = spark.read.parquet(f"{root}/run_stamp=20250206_090000")
    assert other.count() == 5


def test_empty_report_writes_nothing(spark, sf0001):
    out = f"{tempfile.mkdtemp(prefix='fareflow-report-')}/avg"
    fact = read_table(spark, sf0001, "flight_availability")
    assert jobs.fare_report(spark, fact, -1, out).count() == 0
    assert os.listdir(os.path.dirname(out)) == []
    report = jobs.fare_report(spark, fact, fact.first().airline_id, out + "2")
    assert report.count() > 0 and os.path.exists(out + "2")
    ordered = report.collect()
    keys = [(r.airline_id, r.dept_arpt_id, r.arrv_arpt_id, r.cabin_id) for r in ordered]
    assert keys == sorted(keys, key=lambda k: tuple((x is None, x) for x in k))


def test_plan_writes_requests_and_rejects(spark, sf001):
    plan = jobs.plan_requests_job(spark, sf001)
    rows = plan.collect()
    assert rows and {r.status for r in rows} <= {"requested", "rejected"}
    for r in rows:
        assert (r.url is None) == (r.status == "rejected")
        assert (r.reason is None) == (r.status == "requested")
    assert jobs.plan_requests_job(spark, sf001, airline_id=-5).count() == 0
