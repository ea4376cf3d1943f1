"""Queries that build search URLs and read stored search pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from fareflow.functions.pages import DATE_CLASS, HIDDEN, PRICE_CLASS, START_TAG
from fareflow.functions.urls import DEFAULT_BASE_URL
from fareflow.operators import pages as pg
from fareflow.operators import planning as pn
from fareflow.plans.jobs import DEFAULT_SEED_DEPART, DEFAULT_SEED_RETURN
from fareflow.plans.worklist_sql import PLANNING_WORKLIST_SQL, token_url_sql
from fareflow.plans.zones import route_worklist
from fareflow.sources.tables import read_table

BUILD_SEARCH_URL_SQL = """
SELECT DISTINCT request_id, depart, arrive,
       'https://fares.example.test/travel/search?q='
       || replace(url_encode(depart || ' to ' || arrive), '%20', '+') || '&curr=USD' AS search_url
FROM search_requests
"""


def build_search_url(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The plain search URL of each request's route."""
    return pn.build_search_url(read_table(spark, data_dir, "search_requests"), base_url)


REWRITE_CABIN_TOKEN_SQL = """
SELECT DISTINCT request_id, cabin,
  CASE WHEN cabin = 'Business' AND regexp_matches(url, '^(.*?[?&]tfs=)([^&#]*)(.*)$')
       THEN regexp_extract(url, '^(.*?[?&]tfs=)([^&#]*)(.*)$', 1)
            || replace(regexp_extract(url, '^(.*?[?&]tfs=)([^&#]*)(.*)$', 2), 'SAF', 'SAN')
            || regexp_extract(url, '^(.*?[?&]tfs=)([^&#]*)(.*)$', 3)
       ELSE url END AS url_out
FROM search_requests
"""


def rewrite_cabin_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request URL with the Business cabin marker rewritten inside its token."""
    return pn.rewrite_request_cabins(read_table(spark, data_dir, "search_requests"))


BUILD_SEARCH_REQUESTS_SQL = PLANNING_WORKLIST_SQL + f"""
SELECT zone_id, depart_airport_set AS origin, arrive_airport_set AS destination, 'Economy' AS cabin,
       {token_url_sql("DATE '2025-11-19'", "DATE '2025-11-26'",
                      "(SELECT min(carrier) FROM airlines WHERE id = (SELECT airline_id FROM planning_airline))",
                      "depart_airport_set", "arrive_airport_set", "'01'")} AS url
FROM worklist
WHERE length(depart_airport_set) = 3 AND length(arrive_airport_set) = 3
  AND length((SELECT min(carrier) FROM airlines WHERE id = (SELECT airline_id FROM planning_airline))) = 2
"""


def build_search_requests(
    spark: SparkSession,
    data_dir: str,
    airline_id: int | None = None,
    depart_day=DEFAULT_SEED_DEPART,
    return_day=DEFAULT_SEED_RETURN,
    carrier: str | None = None,
    cabin: str = "Economy",
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """A token URL for each work-list route of one airline (default: the one with most zones)."""
    from fareflow.plans.zones import busiest_zone_airline

    za = read_table(spark, data_dir, "zone_airports")
    if airline_id is None:
        airline_id = busiest_zone_airline(za)
    if carrier is None:
        airlines = read_table(spark, data_dir, "airlines")
        row = airlines.where(airlines.id == airline_id).select("carrier").first()
        carrier = row.carrier if row else ""
    worklist = route_worklist(spark, data_dir, airline_id)
    return pn.build_search_requests(worklist, depart_day, return_day, carrier, cabin, base_url)


def _attr_sql(tag: str, name: str) -> str:
    p = (r"(?i)\s" + name + r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))""").replace("'", "''")
    return (
        f"CASE WHEN regexp_matches({tag}, '{p}') THEN regexp_extract({tag}, '{p}', 1) || "
        f"regexp_extract({tag}, '{p}', 2) || regexp_extract({tag}, '{p}', 3) END"
    )


def _class_sql(token: str) -> str:
    t = re.escape(token)
    p = (
        r"(?i)\sclass\s*=\s*(?:\"(?:[^\"]*\s)?" + t + r"(?:\s[^\"]*)?\""
        r"|'(?:[^']*\s)?" + t + r"(?:\s[^']*)?'"
        r"|" + t + r"(?:[\s/>]))"
    )
    return p.replace("'", "''")


# The page field extraction as CTEs ending in ``page_fields``, reused by the page load.
PAGE_FIELDS_CTES = f"""page_tags AS (
  SELECT seq, request_id, step, reading,
         regexp_extract_all(regexp_replace(html, '{HIDDEN.replace("'", "''")}', ' ', 'g'),
                            '{START_TAG.replace("'", "''")}') AS tags
  FROM quote_pages
),
page_classes AS (
  SELECT *, list_filter(tags, lambda x: regexp_matches(x, '{_class_sql(DATE_CLASS)}')) AS dates,
            list_filter(tags, lambda x: regexp_matches(x, '{_class_sql(PRICE_CLASS)}')) AS prices
  FROM page_tags
),
page_fields AS (
  SELECT seq, request_id, step, reading,
         nullif(trim({_attr_sql("dates[1]", "data-value")}), '') AS dept_date_raw,
         nullif(trim({_attr_sql("dates[2]", "data-value")}), '') AS return_date_raw,
         {_attr_sql("prices[1]", "aria-label")} AS label
  FROM page_classes
)"""

EXTRACT_PAGE_FIELDS_SQL = "WITH " + PAGE_FIELDS_CTES + "\nSELECT * FROM page_fields\n"


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure text, return text and price label of each stored search page."""
    return pg.extract_page_fields(read_table(spark, data_dir, "quote_pages"))
