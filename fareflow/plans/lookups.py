"""Lookup queries over the dimension tables and the search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import lookups as lk
from fareflow.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


FIRST_MATCH_PER_KEY_SQL = """
SELECT 'airports' AS dimension, code AS key_text, min(id) AS id, count(DISTINCT id) AS ids
FROM airports WHERE code IS NOT NULL GROUP BY code
UNION ALL
SELECT 'cabins', name, min(id), count(DISTINCT id) FROM cabins WHERE name IS NOT NULL GROUP BY name
UNION ALL
SELECT 'currencies', code, min(id), count(DISTINCT id) FROM currencies WHERE code IS NOT NULL GROUP BY code
"""


def first_match_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup table reduced to one id per code or name."""
    return lk.first_match_per_key(
        _t(spark, data_dir, "airports"), _t(spark, data_dir, "cabins"), _t(spark, data_dir, "currencies")
    )


DUPLICATE_DIMENSION_CODES_SQL = """
SELECT * FROM (
  SELECT 'airports' AS dimension, code AS key_text, list(DISTINCT id ORDER BY id) AS ids, min(id) AS chosen_id
  FROM airports WHERE code IS NOT NULL GROUP BY code HAVING count(DISTINCT id) >= 2
  UNION ALL
  SELECT 'cabins', name, list(DISTINCT id ORDER BY id), min(id)
  FROM cabins WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2
  UNION ALL
  SELECT 'currencies', code, list(DISTINCT id ORDER BY id), min(id)
  FROM currencies WHERE code IS NOT NULL GROUP BY code HAVING count(DISTINCT id) >= 2
) t
"""


def duplicate_dimension_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup codes and names held by several ids, and the id lookups use."""
    return lk.duplicate_dimension_codes(
        _t(spark, data_dir, "airports"), _t(spark, data_dir, "cabins"), _t(spark, data_dir, "currencies")
    )


LOOKUP_AIRPORT_IDS_SQL = """
WITH r AS (SELECT DISTINCT request_id, depart, arrive FROM search_requests),
a AS (SELECT code, min(id) AS id FROM airports GROUP BY code)
SELECT r.request_id, r.depart, r.arrive, d.id AS depart_arpt_id, v.id AS arrv_arpt_id
FROM r LEFT JOIN a d ON d.code = r.depart LEFT JOIN a v ON v.code = r.arrive
"""


def lookup_airport_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's departure and arrival codes resolved to airport ids."""
    return lk.lookup_airport_ids(_t(spark, data_dir, "search_requests"), _t(spark, data_dir, "airports"))


LOOKUP_CABIN_ID_SQL = """
WITH r AS (SELECT DISTINCT request_id, cabin FROM search_requests),
c AS (SELECT name, min(id) AS id FROM cabins GROUP BY name)
SELECT r.request_id, r.cabin, c.id AS cabin_id FROM r LEFT JOIN c ON c.name = r.cabin
"""


def lookup_cabin_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's cabin name resolved to a cabin id."""
    return lk.lookup_cabin_id(_t(spark, data_dir, "search_requests"), _t(spark, data_dir, "cabins"))


LOOKUP_CURRENCY_ID_SQL = """
WITH r AS (
  SELECT DISTINCT request_id,
         CASE WHEN regexp_matches(url, '[?&]curr=') THEN regexp_extract(url, '[?&]curr=([^&#]*)', 1) END AS currency
  FROM search_requests),
c AS (SELECT code, min(id) AS id FROM currencies GROUP BY code)
SELECT r.request_id, r.currency, c.id AS currency_id FROM r LEFT JOIN c ON c.code = r.currency
"""


def lookup_currency_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's currency (the curr parameter of its URL) resolved to an id."""
    return lk.lookup_currency_id(_t(spark, data_dir, "search_requests"), _t(spark, data_dir, "currencies"))


LOOKUP_AIRLINE_NAME_SQL = """
WITH r AS (SELECT DISTINCT request_id, airline_id FROM search_requests)
SELECT r.request_id, r.airline_id, a.name AS airline_name, a.id IS NOT NULL AS known
FROM r LEFT JOIN airlines a ON a.id = r.airline_id
"""


def lookup_airline_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's airline id resolved to the stored airline name."""
    return lk.lookup_airline_name(_t(spark, data_dir, "search_requests"), _t(spark, data_dir, "airlines"))


LOOKUP_ZONE_ID_SQL = """
WITH r AS (SELECT DISTINCT request_id, airline_id, depart, arrive FROM search_requests),
z AS (SELECT airline_id, depart_airport_set, arrive_airport_set, min(zone_id) AS zone_id
      FROM zone_airports GROUP BY 1, 2, 3)
SELECT r.request_id, z.zone_id FROM r LEFT JOIN z
  ON z.airline_id = r.airline_id AND z.depart_airport_set = r.depart AND z.arrive_airport_set = r.arrive
"""


def lookup_zone_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's zone, by airline and exact departure and arrival codes."""
    return lk.lookup_zone_id(_t(spark, data_dir, "search_requests"), _t(spark, data_dir, "zone_airports"))
