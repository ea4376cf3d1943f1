"""Queries over the stored fare fact, bound to a folder of tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Where the
result can be stated in plain SQL, the SQL sits beside the query as a
constant (DuckDB dialect, over views named like the tables); the tests run
both and compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import fact as fo
from fareflow.operators import series as so
from fareflow.sources.tables import read_table


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_availability")


def busiest_airline(fact: DataFrame) -> int | None:
    """The airline with the most stored rows (smallest id on ties)."""
    row = (
        fact.where(F.col("airline_id").isNotNull())
        .groupBy("airline_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("airline_id"))
        .select("airline_id")
        .first()
    )
    return None if row is None else row[0]


def busiest_route(fact: DataFrame) -> tuple[int, int] | None:
    """The directed route with the most stored rows (smallest ids on ties)."""
    row = (
        fact.where(F.col("dept_arpt_id").isNotNull() & F.col("arrv_arpt_id").isNotNull())
        .groupBy("dept_arpt_id", "arrv_arpt_id")
        .count()
        .orderBy(F.col("count").desc(), "dept_arpt_id", "arrv_arpt_id")
        .first()
    )
    return None if row is None else (row[0], row[1])


SERIES_DAYS_SQL = """
WITH days AS (
  SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
         CAST(dept_datetime AS DATE) AS dept_date,
         min(fare) AS fare, count(*) AS stored_rows
  FROM flight_availability
  WHERE fare > 0 AND airline_id IS NOT NULL AND dept_arpt_id IS NOT NULL
    AND arrv_arpt_id IS NOT NULL AND cabin_id IS NOT NULL
    AND CAST(dept_datetime AS DATE) <> DATE '1900-01-01'
  GROUP BY 1, 2, 3, 4, 5
),
flagged AS (
  SELECT *, sum(fare) OVER w AS s, count(*) OVER w AS n,
         5 * fare * count(*) OVER w > 6 * sum(fare) OVER w AS is_blackout
  FROM days
  WINDOW w AS (PARTITION BY airline_id, dept_arpt_id, arrv_arpt_id, cabin_id)
)
"""

AVG_FARE_BY_ROUTE_SQL = """
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
       CAST(CAST(100 * (s // n) + (200 * (s % n) + n) // (2 * n) AS DECIMAL(20,0)) / 100
            AS DECIMAL(12,2)) AS avg_fare
FROM (SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
             CAST(sum(fare) AS BIGINT) AS s, count(fare) AS n
      FROM flight_availability WHERE fare > 50 AND fare < 18000
      GROUP BY 1, 2, 3, 4) t
"""


def avg_fare_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average in-band fare for every airline, route and cabin at once."""
    return fo.avg_fare_by_route(_fact(spark, data_dir))


DAILY_LOWEST_FARE_SQL = SERIES_DAYS_SQL + """
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id, dept_date, fare, stored_rows FROM days
"""


def daily_lowest_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series reduced to its lowest positive fare per departure date."""
    return so.daily_lowest_fare(_fact(spark, data_dir))


ROUTE_MEAN_PRICE_SQL = SERIES_DAYS_SQL + """
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id, count(*) AS days,
       CAST(sum(fare) AS BIGINT) AS fare_sum, sum(fare) / count(*) AS mean_fare
FROM days GROUP BY 1, 2, 3, 4
"""


def route_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily fare of every series, blackout days included."""
    return so.route_mean_price(_fact(spark, data_dir))


FLAG_BLACKOUT_SQL = SERIES_DAYS_SQL + """
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id, dept_date, fare,
       s / n AS series_mean, is_blackout
FROM flagged
"""


def flag_blackout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series day flagged when its fare is above 1.2 times the series mean."""
    return so.flag_blackout(_fact(spark, data_dir))


PEAK_BLACKOUT_PRICE_SQL = SERIES_DAYS_SQL + """
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
       max(CASE WHEN is_blackout THEN fare END) AS peak_price
FROM flagged GROUP BY 1, 2, 3, 4
"""


def peak_blackout_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest blackout-day fare of every series."""
    return so.peak_blackout_price(_fact(spark, data_dir))


AVG_EXCLUDING_BLACKOUT_SQL = SERIES_DAYS_SQL + """
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
       avg(CASE WHEN NOT is_blackout THEN fare END) AS avg_price_excluding_blackout
FROM flagged GROUP BY 1, 2, 3, 4
"""


def avg_excluding_blackout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare of the unflagged days of every series."""
    return so.avg_excluding_blackout(_fact(spark, data_dir))


BLACKOUT_PERIODS_SQL = SERIES_DAYS_SQL + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY airline_id, dept_arpt_id, arrv_arpt_id, cabin_id
                               ORDER BY dept_date) AS rn_all
  FROM flagged
),
islands AS (
  SELECT *, rn_all - row_number() OVER (PARTITION BY airline_id, dept_arpt_id, arrv_arpt_id, cabin_id
                                        ORDER BY dept_date) AS grp
  FROM numbered WHERE is_blackout
)
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
       CAST(row_number() OVER (PARTITION BY airline_id, dept_arpt_id, arrv_arpt_id, cabin_id
                               ORDER BY min(dept_date)) AS INTEGER) AS period_no,
       min(dept_date) AS start_date, max(dept_date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM islands GROUP BY airline_id, dept_arpt_id, arrv_arpt_id, cabin_id, grp
"""


def blackout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every blackout period of every series as an inclusive date range."""
    return so.blackout_periods(_fact(spark, data_dir))


SORT_SERIES_BY_DATE_SQL = SERIES_DAYS_SQL + """
SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id, dept_date, fare,
       CAST(row_number() OVER (PARTITION BY airline_id, dept_arpt_id, arrv_arpt_id, cabin_id
                               ORDER BY dept_date) AS INTEGER) AS day_index
FROM days
"""


def sort_series_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series in departure-date order, its days numbered from 1."""
    return so.sort_series_by_date(_fact(spark, data_dir))


ROUTE_INSIGHTS_SQL = BLACKOUT_PERIODS_SQL.split("SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,\n       CAST(row_number()")[0] + """,
periods AS (
  SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
         min(dept_date) AS start_date, max(dept_date) AS end_date
  FROM islands GROUP BY airline_id, dept_arpt_id, arrv_arpt_id, cabin_id, grp
),
period_lists AS (
  SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
         list({'start_date': start_date, 'end_date': end_date} ORDER BY start_date) AS blackout_periods
  FROM periods GROUP BY 1, 2, 3, 4
),
stats AS (
  SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id,
         max(CASE WHEN is_blackout THEN fare END) AS peak_price,
         avg(CASE WHEN NOT is_blackout THEN fare END) AS avg_price_excluding_blackout
  FROM flagged GROUP BY 1, 2, 3, 4
)
SELECT s.airline_id, s.dept_arpt_id, s.arrv_arpt_id, s.cabin_id,
       coalesce(p.blackout_periods, []) AS blackout_periods,
       s.peak_price, s.avg_price_excluding_blackout
FROM stats s LEFT JOIN period_lists p
  ON s.airline_id = p.airline_id AND s.dept_arpt_id = p.dept_arpt_id
 AND s.arrv_arpt_id = p.arrv_arpt_id AND s.cabin_id = p.cabin_id
"""


def route_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blackout periods, peak blackout fare and typical fare of every series."""
    return so.route_insights(_fact(spark, data_dir))


FILTER_FARE_BAND_SQL = """
WITH top AS (
  SELECT airline_id FROM flight_availability WHERE airline_id IS NOT NULL
  GROUP BY airline_id ORDER BY count(*) DESC, airline_id LIMIT 1
)
SELECT f.* FROM flight_availability f
WHERE f.airline_id = (SELECT airline_id FROM top) AND f.fare > 50 AND f.fare < 18000
"""


def filter_fare_band(spark: SparkSession, data_dir: str, airline_id: int | None = None) -> DataFrame:
    """One airline's rows with a fare strictly between 50 and 18000.

    Without an airline the busiest airline of the fact is used.
    """
    fact = _fact(spark, data_dir)
    if airline_id is None:
        airline_id = busiest_airline(fact)
    return fo.filter_fare_band(fact, airline_id)


FILTER_ROUTE_SQL = """
WITH top AS (
  SELECT dept_arpt_id, arrv_arpt_id FROM flight_availability
  WHERE dept_arpt_id IS NOT NULL AND arrv_arpt_id IS NOT NULL
  GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1
)
SELECT f.* FROM flight_availability f JOIN top t
  ON f.dept_arpt_id = t.dept_arpt_id AND f.arrv_arpt_id = t.arrv_arpt_id
"""


def filter_route(
    spark: SparkSession, data_dir: str, dept_arpt_id: int | None = None, arrv_arpt_id: int | None = None
) -> DataFrame:
    """Rows of one directed route; by default the busiest route of the fact."""
    fact = _fact(spark, data_dir)
    if dept_arpt_id is None or arrv_arpt_id is None:
        route = busiest_route(fact)
        if route is None:
            return fact.limit(0)
        dept_arpt_id, arrv_arpt_id = route
    return fo.filter_route(fact, dept_arpt_id, arrv_arpt_id)


DROP_SENTINEL_DATES_SQL = """
SELECT * FROM flight_availability
WHERE dept_datetime IS NULL OR CAST(dept_datetime AS DATE) <> DATE '1900-01-01'
"""


def drop_sentinel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row except those departing on the placeholder 1900-01-01."""
    return fo.drop_sentinel_dates(_fact(spark, data_dir))


FORMAT_MIDNIGHT_SQL = """
SELECT id, strftime(CAST(sample_datetime AS DATE), '%Y-%m-%d') || ' 00:00:00' AS sample_text,
       strftime(CAST(dept_datetime AS DATE), '%Y-%m-%d') || ' 00:00:00' AS dept_text
FROM flight_availability
"""


def format_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and departure times as midnight timestamps in text."""
    return fo.format_fact_midnights(_fact(spark, data_dir))


MAX_FARE_ID_SQL = "SELECT CAST(coalesce(max(id), 0) AS BIGINT) AS max_id FROM flight_availability"


def max_fare_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest stored fare id, or 0 for an empty fact."""
    return fo.max_fare_id(_fact(spark, data_dir))


SATURATED_ZONES_SQL = """
SELECT zone_id, count(id) AS stored_rows FROM flight_availability
WHERE zone_id IS NOT NULL GROUP BY zone_id HAVING count(id) > 1000
"""


def saturated_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones already holding more than 1000 stored fare rows."""
    return fo.saturated_zones(_fact(spark, data_dir))


FACT_LOAD_KEY_DUPLICATES_SQL = """
SELECT dept_datetime, dept_arpt_id, arrv_arpt_id, cabin_id, count(*) AS stored_rows,
       count(DISTINCT airline_id) AS airlines, min(fare) AS min_fare, max(fare) AS max_fare
FROM flight_availability GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""


def fact_load_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load keys the fact holds more than once, with airline count and fare range."""
    return fo.fact_load_key_duplicates(_fact(spark, data_dir))


FARE_ID_COLLISIONS_SQL = """
SELECT id, count(*) AS stored_rows, count(DISTINCT f) AS variants
FROM (SELECT id, f FROM flight_availability f) t
GROUP BY id HAVING count(DISTINCT f) > 1
"""


def fare_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare ids reused for different rows, apart from identical rows written twice."""
    return fo.fare_id_collisions(_fact(spark, data_dir))


MISLABELLED_CABIN_ROWS_SQL = """
SELECT f.cabin_id, f.search_by_cabin_class, count(*) AS stored_rows
FROM flight_availability f LEFT JOIN cabins c ON c.id = f.cabin_id
WHERE c.id IS NULL OR f.search_by_cabin_class IS NULL OR f.search_by_cabin_class <> c.name
GROUP BY 1, 2
"""


def mislabelled_cabin_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose cabin text disagrees with the name of their cabin id."""
    return fo.mislabelled_cabin_rows(_fact(spark, data_dir), read_table(spark, data_dir, "cabins"))


UNKNOWN_ZONE_FARES_SQL = """
SELECT airline_id, reason, count(*) AS stored_rows FROM (
  SELECT f.airline_id,
         CASE WHEN f.zone_id IS NULL THEN 'null_zone'
              WHEN NOT EXISTS (SELECT 1 FROM zones z WHERE z.id = f.zone_id) THEN 'unknown_zone' END AS reason
  FROM flight_availability f) t
WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def unknown_zone_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per airline whose zone is missing or points to no zone."""
    return fo.unknown_zone_fares(_fact(spark, data_dir), read_table(spark, data_dir, "zones"))


FARE_CALENDAR_SQL = SERIES_DAYS_SQL + """
SELECT dept_arpt_id, arrv_arpt_id, cabin_id, dept_date,
       min(fare) AS lowest_fare, arg_min(airline_id, (fare, airline_id)) AS airline_id, count(*) AS airlines
FROM days GROUP BY 1, 2, 3, 4
"""


def fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest fare per route, cabin and departure date, with the airline offering it."""
    return so.fare_calendar(_fact(spark, data_dir))


FARE_MOVEMENT_SQL = """
WITH s AS (
  SELECT airline_id, dept_arpt_id, arrv_arpt_id, cabin_id, CAST(dept_datetime AS DATE) AS dept_date,
         CAST(sample_datetime AS DATE) AS sample_date, min(fare) AS fare
  FROM flight_availability
  WHERE fare > 0 AND airline_id IS NOT NULL AND dept_arpt_id IS NOT NULL
    AND arrv_arpt_id IS NOT NULL AND cabin_id IS NOT NULL AND sample_datetime IS NOT NULL
    AND CAST(dept_datetime AS DATE) <> DATE '1900-01-01'
  GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *, lag(sample_date) OVER w AS prev_sample_date, lag(fare) OVER w AS prev_fare,
       fare - lag(fare) OVER w AS change
FROM s
WINDOW w AS (PARTITION BY airline_id, dept_arpt_id, arrv_arpt_id, cabin_id, dept_date ORDER BY sample_date)
"""


def fare_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each trip's lowest fare between consecutive sample days."""
    return so.fare_movement(_fact(spark, data_dir))
