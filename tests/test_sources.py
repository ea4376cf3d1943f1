"""Source and sink helpers that need no database: JDBC range split and validation, CSV insights."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from fareflow.operators import series as so
from fareflow.sources import files
from fareflow.sources.jdbc import id_range_predicates, staging_statements, valid_fare_rows
from fareflow.sources.tables import read_table
from fareflow.schemas import FACT_NAMES


def test_range_predicates_cover_every_id_once(spark):
    ids = [None, -5, 0, 1, 2, 99, 100, 101, 250, 999, 1000, 1001, 5000]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for parts in (1, 2, 3, 7, 16):
        preds = id_range_predicates(0, 1000, parts)
        hits = []
        for p in preds:
            hits += [r.id for r in df.where(p).collect()]
        assert sorted(hits, key=lambda x: (x is not None, x)) == sorted(ids, key=lambda x: (x is not None, x))


def test_validation_drops_rows_with_a_null_key_part(spark, sf0001):
    fact = read_table(spark, sf0001, "flight_availability")
    broken = fact.limit(3).withColumn("cabin_id", F.lit(None).cast("bigint"))
    got = valid_fare_rows(fact.unionByName(broken))
    assert got.columns == FACT_NAMES
    assert got.count() == fact.where(
        F.col("dept_datetime").isNotNull() & F.col("dept_arpt_id").isNotNull()
        & F.col("arrv_arpt_id").isNotNull() & F.col("cabin_id").isNotNull()
    ).count()


def test_insights_csv_keeps_periods_as_json(spark, sf001):
    ins = so.route_insights(read_table(spark, sf001, "flight_availability"))
    path = f"{tempfile.mkdtemp(prefix='fareflow-insights-')}/insights"
    files.write_insights_csv(ins, path)
    back = spark.read.options(**files.CSV_OPTIONS).csv(path)
    assert back.count() == ins.count()
    row = back.where(F.col("blackout_periods") != "[]").first()
    periods = json.loads(row.blackout_periods)
    assert periods and {"start_date", "end_date"} <= set(periods[0])
    dt.date.fromisoformat(periods[0]["start_date"])


def test_staging_table_takes_the_targets_types():
    create, insert, drop = staging_statements("fares", "fares_new")
    assert create.startswith("CREATE TABLE fares_new AS SELECT id, ") and create.endswith("FROM fares WHERE 1 = 0")
    assert "VARCHAR" not in create
    assert insert.startswith("INSERT INTO fares (id, ") and insert.endswith("FROM fares_new")
    assert drop == "DROP TABLE fares_new"
