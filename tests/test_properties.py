"""Properties that must hold whatever the data: checked on random and stored inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F
from fareflow.operators import readings as rd
from fareflow.operators import series as so
from fareflow.schemas import SCHEMAS, SERIES_KEY
from fareflow.sources.tables import read_table
from model import LoadModel


def random_readings(seed: int, requests: int = 300):
    """Made-up readings with many repeated, off-by-one and unparsable dates."""
    rnd = random.Random(seed)
    rows, seq = [], 0
    for rid in range(1, requests + 1):
        sample = dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randrange(30))
        start = sample + dt.timedelta(days=rnd.randrange(0, 6))
        prev = None
        steps = rnd.sample(range(1, 40), rnd.randrange(1, 25))
        for step in sorted(steps):
            kind = rnd.random()
            if kind < 0.15:
                text = None
            elif kind < 0.2:
                text = "not a date"
            elif kind < 0.4 and prev is not None:
                text = prev
            else:
                day = start - dt.timedelta(days=step + rnd.choice([-2, -1, 0, 0, 0, 1, 1, 2]))
                text = day.isoformat() if rnd.random() < 0.8 else day.strftime("%d-%m-%Y")
            ret = None if rnd.random() < 0.05 else (text if rnd.random() < 0.5 else "2030-01-01")
            prev = text
            seq += 1
            rows.append(
                (seq, rid, step, rnd.random() > 0.25, 1, "AAA", "BBB", "Economy", sample, None, text, ret,
                 "100 US dollars", "90 US dollars")
            )
            if rnd.random() < 0.1:
                rows.append(rows[-1])
    return rows


def test_window_repair_equals_the_fold(spark):
    for seed in (1, 2, 3):
        rows = random_readings(seed)
        df = spark.createDataFrame(rows, SCHEMAS["quotes"])
        got = Counter(
            (r.request_id, r.step, r.dept_date, r.return_date, r.date_ok)
            for r in rd.repair_departure_dates(df).collect()
        )
        quotes = [dict(zip(SCHEMAS["quotes"].fieldNames(), r)) for r in rows]
        m = LoadModel(quotes, [], [], [], [], [], [])
        want = Counter(
            (rid, s["step"], s["dept_date"], s["return_date"], s["date_ok"]) for rid, out in m.steps.items() for s in out
        )
        assert got == want
        cuts = {r.request_id: r.stop_step for r in rd.cutoff_after_failures(df).collect()}
        assert cuts == m.stop_fail
        today = {r.request_id: r.stop_step for r in rd.cutoff_at_today(df).collect()}
        assert today == m.stop_today


def test_periods_cover_exactly_the_flagged_days(spark, sf001):
    fact = read_table(spark, sf001, "flight_availability")
    flagged = so.flag_blackout(fact).where("is_blackout")
    periods = so.blackout_periods(fact)
    # Each flagged day lies in exactly one period of its series.
    inside = flagged.join(periods, SERIES_KEY).where(
        (F.col("dept_date") >= F.col("start_date")) & (F.col("dept_date") <= F.col("end_date"))
    )
    per_day = inside.groupBy(*SERIES_KEY, "dept_date").count()
    assert per_day.where("count != 1").count() == 0
    assert per_day.count() == flagged.count()
    assert periods.agg(F.sum("days")).first()[0] == flagged.count()


def test_partitioning_changes_nothing(spark, sf001):
    quotes = read_table(spark, sf001, "quotes")
    shuffled = quotes.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    a = rd.repair_departure_dates(quotes)
    b = rd.repair_departure_dates(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    fact = read_table(spark, sf001, "flight_availability")
    x = so.route_insights(fact)
    y = so.route_insights(fact.repartition(5, F.rand(11)))
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
