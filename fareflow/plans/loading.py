"""Queries over price readings and the load path, bound to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import ingest as ig
from fareflow.operators import readings as rd
from fareflow.operators.fact import departing_in
from fareflow.schemas import FACT_COLUMNS, LOADER_FIXED_VALUES
from fareflow.session import run_folder
from fareflow.sources.files import materialise, write_parquet
from fareflow.sources.tables import read_dimensions, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


DEDUPE_REPLAYED_QUOTES_SQL = """
SELECT seq, any_value(request_id) AS request_id, any_value(step) AS step, any_value(nav_ok) AS nav_ok,
       any_value(airline_id) AS airline_id, any_value(depart) AS depart, any_value(arrive) AS arrive,
       any_value(cabin) AS cabin, any_value(sample_date) AS sample_date, any_value(captured_at) AS captured_at,
       any_value(dept_date_raw) AS dept_date_raw, any_value(return_date_raw) AS return_date_raw,
       any_value(first_label) AS first_label, any_value(second_label) AS second_label,
       count(*) - 1 AS copies
FROM quotes GROUP BY seq
"""


def dedupe_replayed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per seq, replayed copies removed and counted."""
    return rd.dedupe_replayed_quotes(_t(spark, data_dir, "quotes"))


def _date_sql(x: str) -> str:
    t = f"trim({x})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END"
    )


def _fare_sql(x: str) -> str:
    t = f"trim(replace({x}, 'US dollars', ''))"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS BIGINT) END"


PARSE_DATES_SQL = f"""
SELECT DISTINCT seq, {_date_sql('dept_date_raw')} AS dept_date, {_date_sql('return_date_raw')} AS return_date
FROM quotes
"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's departure and return texts parsed into dates."""
    return rd.parse_reading_dates(_t(spark, data_dir, "quotes"))


PARSE_PRICE_LABEL_SQL = f"""
SELECT DISTINCT seq, {_fare_sql('first_label')} AS first_fare, {_fare_sql('second_label')} AS second_fare
FROM quotes
"""


def parse_price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both price labels of each reading in whole US dollars."""
    return rd.parse_price_labels(_t(spark, data_dir, "quotes"))


LOWEST_OBSERVED_PRICE_SQL = f"""
SELECT seq, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) ELSE 0 END AS fare,
       a IS NOT NULL AND b IS NOT NULL AS price_ok
FROM (SELECT DISTINCT seq, {_fare_sql('first_label')} AS a, {_fare_sql('second_label')} AS b FROM quotes) t
"""


def lowest_observed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lower of each reading's two prices, or 0 with a failure flag."""
    return rd.lowest_observed_prices(_t(spark, data_dir, "quotes"))


EXPAND_DATE_GRID_SQL = """
WITH r AS (SELECT DISTINCT request_id, seed_depart, seed_return, sample_date FROM search_requests)
SELECT request_id, CAST(k AS INTEGER) AS step,
       CAST(seed_depart - CAST(k AS INTEGER) AS DATE) AS dept_date,
       CAST(seed_return - CAST(k AS INTEGER) AS DATE) AS return_date
FROM r, range(1, 351) AS g(k)
WHERE seed_depart - CAST(k AS INTEGER) >= sample_date
"""


def expand_date_grid(spark: SparkSession, data_dir: str, horizon: int = rd.HORIZON_DAYS) -> DataFrame:
    """Departure and return dates each request should be priced on."""
    return rd.expand_date_grid(_t(spark, data_dir, "search_requests"), horizon)


# Date repair followed step by step: a recursive walk over each request's steps.
REPAIRED_STEPS_SQL = f"""
WITH RECURSIVE firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, step ORDER BY seq) AS rn FROM quotes) t
  WHERE rn = 1
),
p AS (
  SELECT request_id, step, seq, nav_ok, sample_date, first_label, second_label,
         row_number() OVER (PARTITION BY request_id ORDER BY step) AS pos,
         {_date_sql('dept_date_raw')} AS d, {_date_sql('return_date_raw')} AS rt
  FROM firsts
),
walk AS (
  SELECT request_id, pos, step, seq, nav_ok, sample_date, first_label, second_label,
         CASE WHEN d IS NOT NULL AND rt IS NOT NULL THEN d ELSE sample_date END AS dept_date,
         CASE WHEN d IS NOT NULL AND rt IS NOT NULL THEN rt ELSE sample_date END AS return_date,
         d IS NOT NULL AND rt IS NOT NULL AS date_ok
  FROM p WHERE pos = 1
  UNION ALL
  SELECT p.request_id, p.pos, p.step, p.seq, p.nav_ok, p.sample_date, p.first_label, p.second_label,
         CASE WHEN p.d IS NOT NULL AND p.rt IS NOT NULL AND p.d <> w.dept_date THEN p.d
              ELSE CAST(w.dept_date - 1 AS DATE) END,
         CASE WHEN p.d IS NOT NULL AND p.rt IS NOT NULL AND p.d <> w.dept_date THEN p.rt
              ELSE CAST(w.dept_date - 1 AS DATE) END,
         p.d IS NOT NULL AND p.rt IS NOT NULL AND p.d <> w.dept_date
  FROM walk w JOIN p ON p.request_id = w.request_id AND p.pos = w.pos + 1
)"""

REPAIR_DEPARTURE_DATES_SQL = REPAIRED_STEPS_SQL + """
SELECT request_id, step, dept_date, return_date, date_ok FROM walk
"""

CUTOFF_AT_TODAY_SQL = REPAIRED_STEPS_SQL + """,
stops AS (
  SELECT request_id, min(CASE WHEN NOT nav_ok AND dept_date = sample_date THEN step END) AS stop_step
  FROM walk GROUP BY request_id
)
SELECT s.request_id, CAST(s.stop_step AS INTEGER) AS stop_step,
       count(CASE WHEN w.nav_ok AND (s.stop_step IS NULL OR w.step < s.stop_step) THEN 1 END) AS kept_steps
FROM stops s JOIN walk w ON w.request_id = s.request_id
GROUP BY s.request_id, s.stop_step
"""

DISTINCT_DATES_PER_REQUEST_SQL = REPAIRED_STEPS_SQL + """
SELECT request_id, dept_date, CAST(min(step) AS INTEGER) AS first_step, count(*) AS readings
FROM walk WHERE nav_ok GROUP BY request_id, dept_date
"""

CUTOFF_AFTER_FAILURES_SQL = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, step ORDER BY seq) AS rn FROM quotes) t
  WHERE rn = 1
),
runs AS (
  SELECT request_id, step, nav_ok,
         sum(CASE WHEN nav_ok THEN 0 ELSE 1 END) OVER (PARTITION BY request_id ORDER BY step
                                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS failed_run
  FROM firsts
),
stops AS (
  SELECT request_id, min(CASE WHEN failed_run = 3 THEN step END) AS stop_step FROM runs GROUP BY request_id
)
SELECT s.request_id, CAST(s.stop_step AS INTEGER) AS stop_step,
       count(CASE WHEN r.nav_ok AND (s.stop_step IS NULL OR r.step < s.stop_step) THEN 1 END) AS kept_steps
FROM stops s JOIN runs r ON r.request_id = s.request_id
GROUP BY s.request_id, s.stop_step
"""


# The whole normalisation: the walk, both cutoffs, lookups, first reading of each date.
CANDIDATES_SQL = REPAIRED_STEPS_SQL + f""",
runs AS (
  SELECT request_id, step,
         sum(CASE WHEN nav_ok THEN 0 ELSE 1 END) OVER (PARTITION BY request_id ORDER BY step
                                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS failed_run
  FROM walk
),
stops AS (
  SELECT w.request_id,
         least(min(CASE WHEN NOT w.nav_ok AND w.dept_date = w.sample_date THEN w.step END),
               min(CASE WHEN r.failed_run = 3 THEN r.step END)) AS stop_step
  FROM walk w JOIN runs r ON r.request_id = w.request_id AND r.step = w.step
  GROUP BY w.request_id
),
req AS (
  SELECT request_id, min(airline_id) AS airline_id, min(depart) AS depart, min(arrive) AS arrive,
         min(cabin) AS cabin
  FROM quotes GROUP BY request_id
),
ap AS (SELECT code, min(id) AS id FROM airports GROUP BY code),
cb AS (SELECT name, min(id) AS id FROM cabins GROUP BY name),
zn AS (SELECT airline_id, depart_airport_set, arrive_airport_set, min(zone_id) AS zone_id
       FROM zone_airports GROUP BY 1, 2, 3),
accepted AS (
  SELECT r.request_id, r.airline_id, r.cabin, a.name AS airline_name, d.id AS dept_arpt_id, v.id AS arrv_arpt_id,
         c.id AS cabin_id, z.zone_id, (SELECT min(id) FROM currencies WHERE code = 'USD') AS currency_id
  FROM req r
  JOIN airlines a ON a.id = r.airline_id
  JOIN ap d ON d.code = r.depart
  JOIN ap v ON v.code = r.arrive
  JOIN cb c ON c.name = r.cabin
  LEFT JOIN zn z ON z.airline_id = r.airline_id AND z.depart_airport_set = r.depart
                AND z.arrive_airport_set = r.arrive
  WHERE EXISTS (SELECT 1 FROM currencies WHERE code = 'USD')
),
kept AS (
  SELECT w.*, row_number() OVER (PARTITION BY w.request_id, w.dept_date ORDER BY w.step) AS nth
  FROM walk w JOIN stops s ON s.request_id = w.request_id
  WHERE w.nav_ok AND (s.stop_step IS NULL OR w.step < s.stop_step)
),
priced AS (
  SELECT *, {_fare_sql('first_label')} AS fa, {_fare_sql('second_label')} AS fb FROM kept
  WHERE nth = 1 AND dept_date <> DATE '1900-01-01'
),
candidates AS (
  SELECT k.request_id, CAST(k.step AS INTEGER) AS step, k.seq, a.airline_id, a.dept_arpt_id, a.arrv_arpt_id,
         a.cabin_id, a.currency_id, a.zone_id, a.cabin, a.airline_name, k.sample_date, k.dept_date,
         k.return_date,
         CAST(CASE WHEN fa IS NOT NULL AND fb IS NOT NULL THEN least(fa, fb) ELSE 0 END AS BIGINT) AS fare,
         fa IS NOT NULL AND fb IS NOT NULL AS price_ok, k.date_ok
  FROM priced k JOIN accepted a ON a.request_id = k.request_id
)"""

NORMALISE_QUOTES_JOB_SQL = CANDIDATES_SQL + """
SELECT * FROM candidates
"""

WINNERS_SQL = CANDIDATES_SQL + """,
winners AS (
  SELECT * EXCLUDE (nth) FROM (
    SELECT *, row_number() OVER (PARTITION BY dept_date, dept_arpt_id, arrv_arpt_id, cabin_id ORDER BY seq) AS nth
    FROM candidates) t
  WHERE nth = 1
),
inserted AS (
  SELECT * FROM winners w
  WHERE NOT EXISTS (
    SELECT 1 FROM flight_availability f
    WHERE f.dept_datetime = CAST(w.dept_date AS TIMESTAMP) AND f.dept_arpt_id = w.dept_arpt_id
      AND f.arrv_arpt_id = w.arrv_arpt_id AND f.cabin_id = w.cabin_id)
)"""

FIRST_WRITE_WINS_SQL = WINNERS_SQL + """
SELECT * FROM winners
"""

INSERT_IF_ABSENT_SQL = WINNERS_SQL + """
SELECT * FROM inserted
"""

ASSIGN_FARE_IDS_SQL = WINNERS_SQL + """
SELECT request_id, step,
       CAST((SELECT coalesce(max(id), 0) FROM flight_availability)
            + row_number() OVER (ORDER BY request_id, step) AS BIGINT) AS id
FROM inserted
"""

COUNT_EXISTING_KEYS_SQL = CANDIDATES_SQL + """
SELECT c.request_id, c.step, count(f.dept_datetime) AS existing
FROM candidates c LEFT JOIN flight_availability f
  ON f.dept_datetime = CAST(c.dept_date AS TIMESTAMP) AND f.dept_arpt_id = c.dept_arpt_id
 AND f.arrv_arpt_id = c.arrv_arpt_id AND f.cabin_id = c.cabin_id
GROUP BY c.request_id, c.step
"""

INSERTED_ROWS_PER_ROUTE_SQL = WINNERS_SQL + """
SELECT r.request_id, r.depart, r.arrive, count(i.request_id) AS rows_inserted
FROM req r LEFT JOIN inserted i ON i.request_id = r.request_id
GROUP BY r.request_id, r.depart, r.arrive
"""

REQUEST_STEP_OUTCOMES_SQL = CANDIDATES_SQL + """,
per_req AS (
  SELECT w.request_id, count(*) AS steps, count(CASE WHEN NOT w.nav_ok THEN 1 END) AS failed_steps,
         min(CASE WHEN NOT w.nav_ok AND w.dept_date = w.sample_date THEN w.step END) AS stop_today,
         min(CASE WHEN r.failed_run = 3 THEN r.step END) AS stop_fail
  FROM walk w JOIN runs r ON r.request_id = w.request_id AND r.step = w.step
  GROUP BY w.request_id
),
kept_rows AS (
  SELECT request_id, count(*) AS rows_kept, count(CASE WHEN NOT price_ok THEN 1 END) AS price_failures,
         count(CASE WHEN NOT date_ok THEN 1 END) AS date_fallbacks
  FROM candidates GROUP BY request_id
)
SELECT p.request_id, p.steps, p.failed_steps, coalesce(k.rows_kept, 0) AS rows_kept,
       coalesce(k.price_failures, 0) AS price_failures, coalesce(k.date_fallbacks, 0) AS date_fallbacks,
       CASE WHEN p.request_id NOT IN (SELECT request_id FROM accepted) THEN 'rejected'
            WHEN p.stop_today IS NOT NULL AND (p.stop_fail IS NULL OR p.stop_fail > p.stop_today) THEN 'today'
            WHEN p.stop_fail IS NOT NULL THEN 'failures'
            ELSE 'end' END AS stop_reason
FROM per_req p LEFT JOIN kept_rows k ON k.request_id = p.request_id
"""


def _fact_select_sql(id_expr: str) -> str:
    """DuckDB select list of the 46 fact columns built from candidate rows."""
    mapped = {
        "id": id_expr,
        "airline_id": "airline_id",
        "dept_arpt_id": "dept_arpt_id",
        "arrv_arpt_id": "arrv_arpt_id",
        "sample_datetime": "CAST(sample_date AS TIMESTAMP)",
        "search_by_cabin_class": "cabin",
        "dept_datetime": "CAST(dept_date AS TIMESTAMP)",
        "arrv_datetime": "CAST(return_date AS TIMESTAMP)",
        "fare": "fare",
        "operating_airline1": "airline_name",
        "airline_name": "airline_name",
        "currency_id": "currency_id",
        "zone_id": "zone_id",
        "cabin_id": "cabin_id",
    }
    sql_types = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}
    cols = []
    for name, typ in FACT_COLUMNS:
        if name in mapped:
            expr = mapped[name]
        else:
            v = LOADER_FIXED_VALUES[name]
            expr = "NULL" if v is None else (f"'{v}'" if isinstance(v, str) else str(v))
        cols.append(f"CAST({expr} AS {sql_types[typ.simpleString()]}) AS {name}")
    return ",\n       ".join(cols)


BUILD_FARE_ROWS_SQL = CANDIDATES_SQL + f"""
SELECT {_fact_select_sql("NULL")}
FROM candidates
"""

INGEST_QUOTES_JOB_SQL = WINNERS_SQL + f""",
numbered AS (
  SELECT *, (SELECT coalesce(max(id), 0) FROM flight_availability)
            + row_number() OVER (ORDER BY request_id, step) AS new_id
  FROM inserted
)
SELECT {_fact_select_sql("new_id")}
FROM numbered
"""


def repair_departure_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading step with a repaired departure and return date."""
    return rd.repair_departure_dates(_t(spark, data_dir, "quotes"))


def cutoff_at_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each request stops because a failed step reached the run day."""
    return rd.cutoff_at_today(_t(spark, data_dir, "quotes"))


def cutoff_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each request stops after three failed steps in a row."""
    return rd.cutoff_after_failures(_t(spark, data_dir, "quotes"))


def distinct_dates_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct departure dates each request read, with the first step that read each."""
    return rd.distinct_dates_per_request(_t(spark, data_dir, "quotes"))


SPLIT_REJECTS_SQL = """
WITH r AS (SELECT request_id, min(airline_id) AS airline_id, min(depart) AS depart, min(arrive) AS arrive,
                  min(cabin) AS cabin FROM quotes GROUP BY request_id),
c AS (
  SELECT r.request_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM airlines a WHERE a.id = r.airline_id) THEN 'airline'
         WHEN NOT EXISTS (SELECT 1 FROM airports p WHERE p.code = r.depart)
           OR NOT EXISTS (SELECT 1 FROM airports p WHERE p.code = r.arrive) THEN 'airport'
         WHEN NOT EXISTS (SELECT 1 FROM cabins b WHERE b.name = r.cabin) THEN 'cabin'
         WHEN NOT EXISTS (SELECT 1 FROM currencies u WHERE u.code = 'USD') THEN 'currency' END AS reason
  FROM r)
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM c
"""


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's status and, if it cannot be loaded, the first failing check."""
    return ig.split_rejects(_t(spark, data_dir, "quotes"), read_dimensions(spark, data_dir))


RUN_STATUS_SUMMARY_SQL = SPLIT_REJECTS_SQL.replace(
    "SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM c",
    """, s AS (SELECT c.request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
                  coalesce(r.depart, '') || '-' || coalesce(r.arrive, '') AS route
           FROM c JOIN r ON r.request_id = c.request_id)
SELECT status, count(*) AS requests, list(DISTINCT route ORDER BY route) AS routes,
       NOT EXISTS (SELECT 1 FROM s WHERE status = 'rejected') AS all_passed
FROM s GROUP BY status""",
)


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and routes per load status, and whether all requests passed."""
    requests = rd.request_attributes(_t(spark, data_dir, "quotes"))
    return ig.run_status_summary(ig.resolve_requests(requests, read_dimensions(spark, data_dir)))


def _normalised(spark: SparkSession, data_dir: str):
    """Repaired steps, candidates and resolved requests; the steps are written once, so quotes are read once."""
    steps = rd.repaired_steps(_t(spark, data_dir, "quotes"))
    steps = materialise(steps, f"{run_folder(spark, 'steps')}/steps")
    resolved = ig.resolve_requests(rd.request_attributes(steps), read_dimensions(spark, data_dir))
    return steps, ig.normalise_steps(steps, resolved), resolved


def _candidates_and_fact(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Candidates written once to a run folder, and the stored rows of the months they depart in."""
    candidates = materialise(_normalised(spark, data_dir)[1], f"{run_folder(spark, 'candidates')}/candidates")
    return candidates, departing_in(_t(spark, data_dir, "flight_availability"), ig.departure_months(candidates))


def normalise_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw quote readings to one dated, priced, resolved row per request and day."""
    return _normalised(spark, data_dir)[1]


def first_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of new fare rows sharing a load key, the first written (lowest seq)."""
    return ig.first_write_wins(_normalised(spark, data_dir)[1])


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """New fare rows whose load key is not yet stored."""
    candidates, fact = _candidates_and_fact(spark, data_dir)
    return ig.insert_if_absent(ig.first_write_wins(candidates), fact)


def count_existing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate row, how many stored rows already carry its load key."""
    return ig.count_existing_keys(*_candidates_and_fact(spark, data_dir))


def assign_fare_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for the rows to be appended, dense and above the stored maximum."""
    candidates, fact = _candidates_and_fact(spark, data_dir)
    rows = ig.new_fact_rows(candidates, fact, ig.max_id(_t(spark, data_dir, "flight_availability")))
    return rows.select("request_id", "step", "id")


def build_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised readings widened to the 46 fact columns (id left for later)."""
    return ig.build_fare_rows(_normalised(spark, data_dir)[1])


def inserted_rows_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare rows a load appends for each request, zeros included."""
    steps, candidates, _ = _normalised(spark, data_dir)
    candidates = materialise(candidates, f"{run_folder(spark, 'candidates')}/candidates")
    fact = departing_in(_t(spark, data_dir, "flight_availability"), ig.departure_months(candidates))
    return ig.inserted_rows_per_route(steps, ig.insert_if_absent(ig.first_write_wins(candidates), fact))


def request_step_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: readings, failures, fallbacks, kept rows and why it stopped."""
    return ig.request_step_outcomes(*_normalised(spark, data_dir))


REQUEST_INSIGHTS_SQL = CANDIDATES_SQL + """,
priced_rows AS (SELECT request_id, dept_date, fare FROM candidates WHERE fare > 0),
flagged AS (
  SELECT *, 5 * fare * count(*) OVER (PARTITION BY request_id) > 6 * sum(fare) OVER (PARTITION BY request_id)
            AS is_blackout,
         row_number() OVER (PARTITION BY request_id ORDER BY dept_date) AS rn_all
  FROM priced_rows
),
islands AS (
  SELECT *, rn_all - row_number() OVER (PARTITION BY request_id ORDER BY dept_date) AS grp
  FROM flagged WHERE is_blackout
),
periods AS (
  SELECT request_id, list({'start_date': s, 'end_date': e} ORDER BY s) AS blackout_periods
  FROM (SELECT request_id, min(dept_date) AS s, max(dept_date) AS e FROM islands GROUP BY request_id, grp) t
  GROUP BY request_id
),
stats AS (
  SELECT request_id, max(CASE WHEN is_blackout THEN fare END) AS peak_price,
         avg(CASE WHEN NOT is_blackout THEN fare END) AS avg_price_excluding_blackout
  FROM flagged GROUP BY request_id
)
SELECT s.request_id, r.depart, r.arrive, coalesce(p.blackout_periods, []) AS blackout_periods,
       s.peak_price, s.avg_price_excluding_blackout
FROM stats s JOIN req r ON r.request_id = s.request_id LEFT JOIN periods p ON p.request_id = s.request_id
"""


def request_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blackout periods, peak and typical fare within each request's readings.

    Written as one insights row per request (periods kept as a list) under a
    new run folder, and read back.
    """
    _, candidates, resolved = _normalised(spark, data_dir)
    out = f"{run_folder(spark, 'request-insights')}/request_insights"
    write_parquet(ig.request_insights(candidates, resolved), out)
    return spark.read.parquet(out)
