"""Lookups and route planning compared with SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_connect
from fareflow.operators import lookups as lk
from fareflow.operators import zones as zo
from fareflow.plans import lookups as pl
from fareflow.plans import zones as pz
from fareflow.schemas import FACT_SCHEMA, SCHEMAS

CASES = [
    ("first_match_per_key", pl.first_match_per_key, pl.FIRST_MATCH_PER_KEY_SQL),
    ("duplicate_dimension_codes", pl.duplicate_dimension_codes, pl.DUPLICATE_DIMENSION_CODES_SQL),
    ("lookup_airport_ids", pl.lookup_airport_ids, pl.LOOKUP_AIRPORT_IDS_SQL),
    ("lookup_cabin_id", pl.lookup_cabin_id, pl.LOOKUP_CABIN_ID_SQL),
    ("lookup_currency_id", pl.lookup_currency_id, pl.LOOKUP_CURRENCY_ID_SQL),
    ("lookup_airline_name", pl.lookup_airline_name, pl.LOOKUP_AIRLINE_NAME_SQL),
    ("lookup_zone_id", pl.lookup_zone_id, pl.LOOKUP_ZONE_ID_SQL),
    ("join_zone_tables", pz.join_zone_tables, pz.JOIN_ZONE_TABLES_SQL),
    ("filter_eligible_zones", pz.filter_eligible_zones, pz.FILTER_ELIGIBLE_ZONES_SQL),
    ("route_worklist", pz.route_worklist, pz.ROUTE_WORKLIST_SQL),
    ("match_airline_option", pz.match_airline_option, pz.MATCH_AIRLINE_OPTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), duck_connect(data_dir), sql)


def test_code_under_two_ids_resolves_to_smallest_once(spark):
    airports = spark.createDataFrame([(7, "QAX"), (3, "QAX"), (5, "QBX")], SCHEMAS["airports"])
    reqs = spark.createDataFrame([(1, "QAX", "QBX"), (1, "QAX", "QBX"), (2, "qax", "QBX ")], "request_id bigint, depart string, arrive string")
    got = {r.request_id: (r.depart_arpt_id, r.arrv_arpt_id) for r in lk.lookup_airport_ids(reqs, airports).collect()}
    assert got == {1: (3, 5), 2: (None, None)}


def test_two_valid_cabin_rows_repeat_the_route(spark):
    za = spark.createDataFrame([(10, 1, "AAA", "BBB", 0, 0)], SCHEMAS["zone_airports"])
    zones = spark.createDataFrame([(10, 1)], SCHEMAS["zones"])
    zc = spark.createDataFrame([(10, 1, 1), (10, 1, 1)], SCHEMAS["zone_cabins"])
    assert zo.filter_eligible_zones(za, zones, zc, 1).count() == 2


def test_null_zone_rows_never_block_the_worklist(spark):
    za = spark.createDataFrame([(10, 1, "AAA", "BBB", 0, 0)], SCHEMAS["zone_airports"])
    zones = spark.createDataFrame([(10, 1)], SCHEMAS["zones"])
    zc = spark.createDataFrame([(10, 1, 1)], SCHEMAS["zone_cabins"])
    empty = spark.createDataFrame([], FACT_SCHEMA)
    fact = spark.range(1001).select(
        *[(F.col("id") if f.name == "id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    )
    eligible = zo.filter_eligible_zones(za, zones, zc, 1)
    assert zo.route_worklist(eligible, fact).count() == 1
    assert zo.route_worklist(eligible, empty).count() == 1


def test_first_option_containing_the_name(spark):
    za = spark.createDataFrame([(10, 1, "AAA", "BBB", 0, 0), (11, 2, "AAA", "BBB", 0, 0)], SCHEMAS["zone_airports"])
    airlines = spark.createDataFrame([(1, "Sun Air", "SA")], SCHEMAS["airlines"])
    opts = spark.createDataFrame(
        [(10, 0, "Moon Air"), (10, 1, "Sun Air Express"), (10, 2, "Sun Air"), (10, 3, None)], SCHEMAS["airline_options"]
    )
    got = {r.zone_id: (r.position, r.label) for r in zo.match_airline_option(za, airlines, opts).collect()}
    assert got == {10: (1, "Sun Air Express"), 11: (None, None)}


def test_currency_parameter_is_taken_as_written(spark):
    reqs = spark.createDataFrame(
        [(1, "https://x.test/s?tfs=abc&curr=USD"), (2, "https://x.test/s?curr=USD%20"), (3, "https://x.test/s?tfs=a")],
        "request_id bigint, url string",
    )
    cur = spark.createDataFrame([(1, "USD"), (2, "USD ")], SCHEMAS["currencies"])
    got = {r.request_id: (r.currency, r.currency_id) for r in lk.lookup_currency_id(reqs, cur).collect()}
    assert got == {1: ("USD", 1), 2: ("USD%20", None), 3: (None, None)}
