"""Zone and work-list queries for route planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import zones as zo
from fareflow.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def busiest_zone_airline(zone_airports: DataFrame) -> int | None:
    """The airline with the most zone rows (smallest id on ties): the default planning airline."""
    row = (
        zone_airports.where(F.col("airline_id").isNotNull())
        .groupBy("airline_id")
        .count()
        .orderBy(F.col("count").desc(), "airline_id")
        .first()
    )
    return None if row is None else row[0]


PLANNING_AIRLINE_SQL = """
planning_airline AS (
  SELECT airline_id FROM zone_airports WHERE airline_id IS NOT NULL
  GROUP BY airline_id ORDER BY count(*) DESC, airline_id LIMIT 1
)"""


JOIN_ZONE_TABLES_SQL = """
SELECT za.zone_id, za.airline_id, za.depart_airport_set, za.arrive_airport_set, za.min_stops, za.max_stops,
       z.zone_category_id, zc.cabin_id, zc.is_valid
FROM zone_airports za JOIN zones z ON z.id = za.zone_id JOIN zone_cabins zc ON zc.zone_id = za.zone_id
"""


def join_zone_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three zone tables joined on the zone id, every combination kept."""
    return zo.join_zone_tables(
        _t(spark, data_dir, "zone_airports"), _t(spark, data_dir, "zones"), _t(spark, data_dir, "zone_cabins")
    )


FILTER_ELIGIBLE_ZONES_SQL = "WITH" + PLANNING_AIRLINE_SQL + """
SELECT za.zone_id, za.depart_airport_set, za.arrive_airport_set
FROM zone_airports za JOIN zones z ON z.id = za.zone_id JOIN zone_cabins zc ON zc.zone_id = za.zone_id
WHERE za.airline_id = (SELECT airline_id FROM planning_airline)
  AND za.min_stops = 0 AND za.max_stops = 0 AND zc.cabin_id = 1 AND zc.is_valid = 1
  AND z.zone_category_id IN (1, 2)
"""


def filter_eligible_zones(
    spark: SparkSession, data_dir: str, airline_id: int | None = None, **params
) -> DataFrame:
    """One airline's eligible zones before saturation (default: the airline with most zones)."""
    za = _t(spark, data_dir, "zone_airports")
    if airline_id is None:
        airline_id = busiest_zone_airline(za)
    return zo.filter_eligible_zones(
        za, _t(spark, data_dir, "zones"), _t(spark, data_dir, "zone_cabins"), airline_id, **params
    )


ROUTE_WORKLIST_SQL = "WITH" + PLANNING_AIRLINE_SQL + """,
eligible AS (
  SELECT za.zone_id, za.depart_airport_set, za.arrive_airport_set
  FROM zone_airports za JOIN zones z ON z.id = za.zone_id JOIN zone_cabins zc ON zc.zone_id = za.zone_id
  WHERE za.airline_id = (SELECT airline_id FROM planning_airline)
    AND za.min_stops = 0 AND za.max_stops = 0 AND zc.cabin_id = 1 AND zc.is_valid = 1
    AND z.zone_category_id IN (1, 2)
)
SELECT * FROM eligible e
WHERE NOT EXISTS (
  SELECT 1 FROM flight_availability f WHERE f.zone_id = e.zone_id
  GROUP BY f.zone_id HAVING count(f.id) > 1000)
"""


def route_worklist(spark: SparkSession, data_dir: str, airline_id: int | None = None, limit: int = 1000, **params) -> DataFrame:
    """One airline's eligible routes not yet saturated with stored fares."""
    eligible = filter_eligible_zones(spark, data_dir, airline_id, **params)
    return zo.route_worklist(eligible, _t(spark, data_dir, "flight_availability"), limit)


MATCH_AIRLINE_OPTION_SQL = """
WITH z AS (SELECT zone_id, min(airline_id) AS airline_id FROM zone_airports GROUP BY zone_id),
zn AS (SELECT z.zone_id, z.airline_id, a.name AS airline_name FROM z LEFT JOIN airlines a ON a.id = z.airline_id),
hits AS (
  SELECT zn.zone_id, min({'p': o.position, 'l': o.label}) AS best
  FROM zn JOIN airline_options o ON o.zone_id = zn.zone_id
  WHERE o.label IS NOT NULL AND zn.airline_name IS NOT NULL AND contains(o.label, zn.airline_name)
  GROUP BY zn.zone_id
)
SELECT zn.zone_id, zn.airline_id, zn.airline_name, hits.best.p AS position, hits.best.l AS label
FROM zn LEFT JOIN hits ON hits.zone_id = zn.zone_id
"""


def match_airline_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the first offered airline option whose label contains the airline's name."""
    return zo.match_airline_option(
        _t(spark, data_dir, "zone_airports"), _t(spark, data_dir, "airlines"), _t(spark, data_dir, "airline_options")
    )
