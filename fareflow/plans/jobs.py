"""The composed jobs: plan requests, load readings, report fares, find insights.

Each job takes DataFrames and output locations; the ``*_job(spark, data_dir)``
functions at the end bind them to a folder of tables and write under a new
run folder in the session's shared checkpoint folder.

Loading materialises its new rows (a written staging table) before it
appends them to the fact, so the rows returned are exactly the rows
appended, and later reads never recompute them against the grown table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.urls import DEFAULT_BASE_URL
from fareflow.operators import fact as fo
from fareflow.operators import ingest as ig
from fareflow.operators import pages as pg
from fareflow.operators import planning as pn
from fareflow.operators import readings as rd
from fareflow.operators import series as so
from fareflow.operators import zones as zo
from fareflow.plans import loading as loading_sql
from fareflow.plans.reports import busiest_airline
from fareflow.plans.worklist_sql import PLANNING_WORKLIST_SQL, token_url_sql
from fareflow.plans.zones import busiest_zone_airline
from fareflow.schemas import CANDIDATE_COLUMNS, FACT_SCHEMA, SCHEMAS, SERIES_KEY
from fareflow.session import run_folder
from fareflow.sources import files
from fareflow.sources.fact_table import FactTable
from fareflow.sources.tables import Dimensions, read_dimensions, read_table, table_path

# Seed trip used when a plan is run without dates of its own.
DEFAULT_SEED_DEPART = dt.date(2025, 11, 19)
DEFAULT_SEED_RETURN = dt.date(2025, 11, 26)
# Run time used to stamp exports when none is given.
DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)


# ---------------------------------------------------------------- planning


def plan_requests(
    spark: SparkSession,
    zone_airports: DataFrame,
    zones: DataFrame,
    zone_cabins: DataFrame,
    fact: DataFrame,
    airlines: DataFrame,
    options: DataFrame,
    cabins: DataFrame,
    airline_id: int,
    out_dir: str,
    depart_day: dt.date = DEFAULT_SEED_DEPART,
    return_day: dt.date = DEFAULT_SEED_RETURN,
    carrier: str | None = None,
    min_stops: int = 0,
    max_stops: int = 0,
    cabin_id: int = zo.PLANNING_CABIN_ID,
    categories=zo.PLANNING_CATEGORIES,
    limit: int = zo.SATURATION_LIMIT,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Stage the work list, plan one request per route, write requests and rejects.

    Writes under ``out_dir``: ``worklist`` (staged routes), ``requests``
    (url, depart, arrive, cabin), ``rejects`` (origin, destination) and
    ``plan`` (all rows with status and reason). Nothing is written past the
    staging file when the work list is empty, and nothing at all for an
    unknown airline. Returns the plan.
    """
    empty = spark.createDataFrame([], "origin string, destination string, cabin string, status string, reason string, url string")
    known, own_carrier, cabin_name = pn.airline_parameters(airlines, cabins, airline_id, cabin_id)
    if not known:
        return empty
    eligible = zo.filter_eligible_zones(
        zone_airports, zones, zone_cabins, airline_id, min_stops, max_stops, cabin_id, categories
    )
    worklist = zo.route_worklist(eligible, fact, limit)
    if worklist.isEmpty():
        return empty
    files.stage_routes(worklist, f"{out_dir}/worklist", with_zone=True)
    staged = files.read_routes(spark, f"{out_dir}/worklist", with_zone=True)
    plan = pn.plan_requests(
        staged, zone_airports, airlines, options, cabin_name, carrier or own_carrier, depart_day, return_day, base_url
    )
    files.write_parquet(plan, f"{out_dir}/plan")
    plan = spark.read.parquet(f"{out_dir}/plan")
    files.write_requests_csv(plan.where(F.col("status") == "requested"), f"{out_dir}/requests")
    files.write_rejects_csv(plan.where(F.col("status") == "rejected"), f"{out_dir}/rejects")
    return plan


STAGE_ROUTES_CSV_SQL = PLANNING_WORKLIST_SQL + """
SELECT depart_airport_set AS origin, arrive_airport_set AS destination FROM worklist
"""


def stage_routes_csv(spark: SparkSession, data_dir: str, airline_id: int | None = None) -> DataFrame:
    """Stage one airline's work list as origin,destination CSV and read it back."""
    za = read_table(spark, data_dir, "zone_airports")
    if airline_id is None:
        airline_id = busiest_zone_airline(za)
    eligible = zo.filter_eligible_zones(
        za, read_table(spark, data_dir, "zones"), read_table(spark, data_dir, "zone_cabins"), airline_id
    )
    worklist = zo.route_worklist(eligible, read_table(spark, data_dir, "flight_availability"))
    path = f"{run_folder(spark, 'stage-routes')}/routes"
    files.stage_routes(worklist, path)
    return files.read_routes(spark, path)


def _plan_sql() -> str:
    carrier = "(SELECT min(carrier) FROM airlines WHERE id = (SELECT airline_id FROM planning_airline))"
    cabin = "(SELECT min(name) FROM cabins WHERE id = 1)"
    cabin_byte = f"CASE {cabin} WHEN 'Economy' THEN '01' WHEN 'Business' THEN '03' END"
    url = token_url_sql("DATE '2025-11-19'", "DATE '2025-11-26'", carrier, "w.depart_airport_set", "w.arrive_airport_set", cabin_byte)
    return PLANNING_WORKLIST_SQL + f""",
zone_airline AS (
  SELECT z.zone_id, a.name AS airline_name
  FROM (SELECT zone_id, min(airline_id) AS airline_id FROM zone_airports GROUP BY zone_id) z
  LEFT JOIN airlines a ON a.id = z.airline_id
),
matched AS (
  SELECT DISTINCT o.zone_id FROM airline_options o JOIN zone_airline n ON n.zone_id = o.zone_id
  WHERE o.label IS NOT NULL AND n.airline_name IS NOT NULL AND contains(o.label, n.airline_name)
),
planned AS (
  SELECT w.depart_airport_set AS origin, w.arrive_airport_set AS destination, {cabin} AS cabin,
         CASE WHEN w.zone_id NOT IN (SELECT zone_id FROM matched) THEN 'no_airline_option'
              WHEN length(w.depart_airport_set) <> 3 OR length(w.arrive_airport_set) <> 3
                OR coalesce(length({carrier}), 0) <> 2 OR coalesce({cabin} NOT IN ('Economy', 'Business'), true)
              THEN 'unsupported_route' END AS reason,
         {url} AS token_url
  FROM worklist w
  WHERE EXISTS (SELECT 1 FROM airlines WHERE id = (SELECT airline_id FROM planning_airline))
)
SELECT origin, destination, cabin,
       CASE WHEN reason IS NULL THEN 'requested' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN token_url END AS url
FROM planned
"""


def plan_requests_job(spark: SparkSession, data_dir: str, airline_id: int | None = None, **params) -> DataFrame:
    """Plan one search request per unsaturated route of one airline."""
    t = {n: read_table(spark, data_dir, n) for n in
         ["zone_airports", "zones", "zone_cabins", "flight_availability", "airlines", "airline_options", "cabins"]}
    if airline_id is None:
        airline_id = busiest_zone_airline(t["zone_airports"])
    return plan_requests(
        spark,
        t["zone_airports"],
        t["zones"],
        t["zone_cabins"],
        t["flight_availability"],
        t["airlines"],
        t["airline_options"],
        t["cabins"],
        airline_id,
        run_folder(spark, "plan"),
        **params,
    )


PLAN_REQUESTS_JOB_SQL = _plan_sql()


# ---------------------------------------------------------------- loading


@dataclass
class LoadRun:
    """What one load produced: appended fact rows and its reports."""

    appended: DataFrame
    rejects: DataFrame
    per_request: DataFrame
    summary: DataFrame


def load_readings(
    spark: SparkSession,
    readings: DataFrame,
    dims: Dimensions,
    fact: FactTable,
    work_dir: str,
    strip_separators: bool = False,
) -> LoadRun:
    """Normalise readings, keep unseen load keys, assign ids and append to the fact.

    The new rows are written to ``work_dir/staged`` and appended from there, so
    the append and the returned rows are the same rows. The append is the last
    write: a load that stops before it is simply run again, and one that
    stops after it appends nothing more. Side outputs under ``work_dir``:
    ``rejects`` (request_id, depart, arrive, status, reason), ``per_request``
    and ``summary``.
    """
    # Steps, requests and candidates each feed several writes: written once, lineage cut.
    steps = files.materialise(rd.repaired_steps(readings), f"{work_dir}/steps")
    resolved = files.materialise(ig.resolve_requests(rd.request_attributes(steps), dims), f"{work_dir}/requests")
    candidates = files.materialise(ig.normalise_steps(steps, resolved, strip_separators), f"{work_dir}/candidates")
    stored = fact.read(ig.departure_months(candidates))
    staged = files.materialise(ig.new_fact_rows(candidates, stored, ig.max_id(fact.read())), f"{work_dir}/staged")

    statuses = resolved.select("request_id", "depart", "arrive", "status", "reason")
    files.write_parquet(statuses.where(F.col("status") == "rejected"), f"{work_dir}/rejects")
    files.write_parquet(ig.inserted_rows_per_route(resolved, staged), f"{work_dir}/per_request")
    files.write_parquet(ig.run_status_summary(statuses), f"{work_dir}/summary")
    fact.append(ig.build_fare_rows(staged))
    return LoadRun(
        appended=ig.build_fare_rows(staged),
        rejects=spark.read.parquet(f"{work_dir}/rejects"),
        per_request=spark.read.parquet(f"{work_dir}/per_request"),
        summary=spark.read.parquet(f"{work_dir}/summary"),
    )


def layered_fact(spark: SparkSession, data_dir: str, append_path: str) -> FactTable:
    """The stored fact of a folder, with appends going to a folder of their own."""
    return FactTable(spark, append_path=append_path, read_paths=[table_path(data_dir, "flight_availability")])


INGEST_QUOTES_JOB_SQL = loading_sql.INGEST_QUOTES_JOB_SQL


def ingest_quotes_job(spark: SparkSession, data_dir: str, appends: str | None = None) -> DataFrame:
    """Load the quote readings into the fare fact; returns the appended rows.

    ``appends`` is the lasting folder of appended fact rows. A second run on it
    appends nothing. By default each run starts one of its own.
    """
    run = run_folder(spark, "ingest-quotes")
    fact = layered_fact(spark, data_dir, appends or f"{run}/flight_availability")
    readings = read_table(spark, data_dir, "quotes")
    return load_readings(spark, readings, read_dimensions(spark, data_dir), fact, run).appended


def _pages_load_sql() -> str:
    """The load SQL run on readings built from page snapshots instead of quotes."""
    from fareflow.plans.planning import PAGE_FIELDS_CTES

    readings = PAGE_FIELDS_CTES + """,
snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, step, reading ORDER BY seq) AS k
                 FROM page_fields) t WHERE k = 1
),
page_steps AS (
  SELECT coalesce(r1.request_id, r2.request_id) AS request_id, coalesce(r1.step, r2.step) AS step,
         least(r1.seq, r2.seq) AS seq,
         CASE WHEN r1.seq IS NOT NULL THEN r1.dept_date_raw ELSE r2.dept_date_raw END AS dept_date_raw,
         CASE WHEN r1.seq IS NOT NULL THEN r1.return_date_raw ELSE r2.return_date_raw END AS return_date_raw,
         r1.label AS first_label, r2.label AS second_label
  FROM (SELECT * FROM snap WHERE reading = 1) r1
  FULL OUTER JOIN (SELECT * FROM snap WHERE reading = 2) r2
    ON r1.request_id = r2.request_id AND r1.step = r2.step
),
page_readings AS (
  SELECT s.seq, s.request_id, s.step, true AS nav_ok, r.airline_id, r.depart, r.arrive, r.cabin,
         r.sample_date, s.dept_date_raw, s.return_date_raw, s.first_label, s.second_label
  FROM page_steps s
  JOIN (SELECT DISTINCT request_id, airline_id, depart, arrive, cabin, sample_date FROM search_requests) r
    ON r.request_id = s.request_id
),"""
    load = loading_sql.INGEST_QUOTES_JOB_SQL.lstrip()
    prefix = "WITH RECURSIVE "
    assert load.startswith(prefix)
    # The same load, reading the page readings where it read the quotes table.
    return prefix + readings + "\n" + load[len(prefix):].replace("FROM quotes", "FROM page_readings")


INGEST_PAGES_JOB_SQL = _pages_load_sql()


def ingest_pages_job(spark: SparkSession, data_dir: str, appends: str | None = None) -> DataFrame:
    """Load readings extracted from stored search pages; returns the appended rows.

    ``appends`` is the lasting folder of appended fact rows, as for quotes.
    """
    run = run_folder(spark, "ingest-pages")
    fact = layered_fact(spark, data_dir, appends or f"{run}/flight_availability")
    readings = pg.readings_from_pages(read_table(spark, data_dir, "quote_pages"), read_table(spark, data_dir, "search_requests"))
    files.write_parquet(readings, f"{run}/readings")
    readings = spark.read.schema(SCHEMAS["quotes"]).parquet(f"{run}/readings")
    return load_readings(spark, readings, read_dimensions(spark, data_dir), fact, run).appended


# ---------------------------------------------------------------- reporting


def fare_report(spark: SparkSession, fact: DataFrame, airline_id: int, out_path: str) -> DataFrame:
    """One airline's sorted average-fare report, written as CSV; an empty one leaves no file."""
    report = fo.sort_fare_report(fo.avg_fare_by_route(fact, airline_id))
    if report.isEmpty():
        return report
    files.write_parquet(report, f"{out_path}.parquet")
    report = fo.sort_fare_report(spark.read.parquet(f"{out_path}.parquet"))
    files.write_csv(report, out_path)
    return report


FARE_REPORT_JOB_SQL = """
WITH top AS (
  SELECT airline_id FROM flight_availability WHERE airline_id IS NOT NULL
  GROUP BY airline_id ORDER BY count(*) DESC, airline_id LIMIT 1
)
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
       CAST(CAST(100 * (s // n) + (200 * (s % n) + n) // (2 * n) AS DECIMAL(20,0)) / 100
            AS DECIMAL(12,2)) AS avg_fare
FROM (SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
             CAST(sum(fare) AS BIGINT) AS s, count(fare) AS n
      FROM flight_availability
      WHERE fare > 50 AND fare < 18000 AND airline_id = (SELECT airline_id FROM top)
      GROUP BY 1, 2, 3, 4) t
"""


def fare_report_job(spark: SparkSession, data_dir: str, airline_id: int | None = None) -> DataFrame:
    """Average fare per route and cabin for one airline (default: the busiest)."""
    fact = read_table(spark, data_dir, "flight_availability")
    if airline_id is None:
        airline_id = busiest_airline(fact)
    return fare_report(spark, fact, airline_id, f"{run_folder(spark, 'fare-report')}/avg_fare")


def route_insights(spark: SparkSession, fact: DataFrame, out_path: str) -> DataFrame:
    """Write one insights row per series (periods kept as a list) and read it back."""
    files.write_parquet(so.route_insights(fact), out_path)
    return spark.read.parquet(out_path)


def route_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blackout insights for every fare series of the stored fact."""
    fact = read_table(spark, data_dir, "flight_availability")
    return route_insights(spark, fact, f"{run_folder(spark, 'insights')}/route_insights")


def request_insights_job(spark: SparkSession, readings: DataFrame, dims: Dimensions, out_path: str) -> DataFrame:
    """Write one insights row per request from its just-collected readings."""
    resolved = ig.resolve_requests(rd.request_attributes(readings), dims)
    candidates = ig.normalise_steps(rd.repaired_steps(readings), resolved)
    files.write_parquet(ig.request_insights(candidates, resolved), out_path)
    return spark.read.parquet(out_path)


SINK_FARES_FILE_SQL = "SELECT *, '20260701_000000' AS run_stamp FROM flight_availability"


def sink_fares_file(spark: SparkSession, data_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Export the fact with all 46 columns under a folder stamped with the run time."""
    fact = read_table(spark, data_dir, "flight_availability")
    return files.export_fares(fact, f"{run_folder(spark, 'export')}/fares", run_time)


__all__ = [
    "CANDIDATE_COLUMNS",
    "FACT_SCHEMA",
    "SERIES_KEY",
    "fare_report_job",
    "ingest_pages_job",
    "ingest_quotes_job",
    "load_readings",
    "plan_requests_job",
    "route_insights_job",
    "sink_fares_file",
    "stage_routes_csv",
]
