"""Streams that stop in the middle of a batch and go on later end like one load."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from fareflow.operators.series import route_insights
from fareflow.session import run_folder
from fareflow.sources.tables import read_table
from fareflow.streaming import insights


class Stopped(Exception):
    pass


def stop_after(monkeypatch, owner, name: str) -> None:
    """Let ``name`` do all its writes and then fail, so that its batch is never committed."""
    whole = getattr(owner, name)

    def stopped(*args):
        whole(*args)
        raise Stopped

    monkeypatch.setattr(owner, name, stopped)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stopped_insights_equal_one_pass(spark, sf0001, monkeypatch):
    fact = read_table(spark, sf0001, "flight_availability")
    folder = run_folder(spark, "stopped-insights")
    part = lambda i: fact.where(F.coalesce(F.pmod("id", F.lit(3)), F.lit(0)) == i)

    def refresh() -> None:
        insights.run_route_insights_stream(
            spark, f"{folder}/incoming", f"{folder}/out", f"{folder}/checkpoint", initial_fact=part(0)
        )

    part(1).write.parquet(f"{folder}/incoming")
    refresh()
    part(2).union(part(1)).write.mode("append").parquet(f"{folder}/incoming")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        stop_after(patch, insights, "add_insights")
        refresh()
    refresh()
    assert same(insights.read_insights(spark, f"{folder}/out"), route_insights(fact))


def test_insights_stream_computes_in_plain_batches(spark, sf0001):
    fact = read_table(spark, sf0001, "flight_availability").where("id % 20 = 0")
    folder = run_folder(spark, "plain-insights")
    fact.write.parquet(f"{folder}/incoming")
    query = insights.run_route_insights_stream(spark, f"{folder}/incoming", f"{folder}/out", f"{folder}/checkpoint")
    # A processor called for each series took most of the time.
    assert not query.lastProgress.stateOperators
    assert same(insights.read_insights(spark, f"{folder}/out"), route_insights(fact))
