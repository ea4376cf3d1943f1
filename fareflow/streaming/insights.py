"""Route insights kept current while fare rows stream into the fact.

One new price moves its series mean and can change every earlier flag of
the series, so a series that receives a row is recomputed over all of its
days. The fact that the rows are appended to holds them already, so nothing
else is kept: a batch reads the six columns that insights need and goes on with
the series that it touches.

The output table gets one row per touched series and batch, and the newest row
of a series counts. A repeated batch adds equal rows, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.operators.series import daily_lowest_fare, flag_days, insights_of, priced_days, tasks_for, whole_series
from fareflow.schemas import FACT_NAMES, FACT_SCHEMA, INSIGHT_PERIOD, SERIES_KEY
from fareflow.sources.files import path_exists

INSIGHT = T.StructType(
    [T.StructField(c, T.LongType()) for c in SERIES_KEY]
    + [
        T.StructField("blackout_periods", T.ArrayType(INSIGHT_PERIOD)),
        T.StructField("peak_price", T.LongType()),
        T.StructField("avg_price_excluding_blackout", T.DoubleType()),
    ]
)

# Up to this many touched series are sent to every task that reads the fact.
FEW_SERIES = 300_000


def days_of_touched(fact: DataFrame, touched: DataFrame) -> DataFrame:
    """All days of the fact's series that ``touched`` names, each with its lowest fare."""
    tasks = tasks_for(fact)
    if touched.count() <= FEW_SERIES:
        days = daily_lowest_fare(fact.join(F.broadcast(touched), SERIES_KEY, "left_semi"), tasks=tasks)
        return days.repartition(tasks, *SERIES_KEY)
    return daily_lowest_fare(fact, tasks=tasks).repartition(tasks, *SERIES_KEY).join(touched, SERIES_KEY, "left_semi")


def add_insights(days: DataFrame, batch_id: int, out_path: str) -> None:
    """Write the insights of the series in ``days``, which holds all days of each."""
    found = insights_of(flag_days(days, SERIES_KEY), SERIES_KEY)
    rows = found.select(*[F.col(f.name).cast(f.dataType) for f in INSIGHT.fields], F.lit(batch_id).cast("long").alias("batch"))
    rows.write.mode("append").parquet(out_path)


def run_route_insights_stream(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    checkpoint_path: str,
    initial_fact: DataFrame | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Stream appended fact files from ``source_path`` and maintain insights at ``out_path``.

    ``source_path`` keeps its files, as a fact does. ``initial_fact`` holds fact
    rows that lie outside of it; their series get insights before the first batch.
    Keep or renew ``out_path`` and ``checkpoint_path`` together.
    Returns the query, already finished when ``available_now`` is set.
    """
    if initial_fact is not None and not path_exists(spark, checkpoint_path):
        add_insights(whole_series(initial_fact), -1, out_path)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = batch.distinct().checkpoint()
        if touched.isEmpty():
            return
        fact = spark.read.schema(FACT_SCHEMA).parquet(source_path).select(*FACT_NAMES)
        if initial_fact is not None:
            fact = fact.unionByName(initial_fact.select(*FACT_NAMES))
        add_insights(days_of_touched(fact, touched), batch_id, out_path)

    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    series = priced_days(reader.parquet(source_path)).select(*SERIES_KEY)
    writer = series.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path).foreachBatch(refresh)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_insights(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest insights of every series."""
    rows = spark.read.schema(T.StructType([*INSIGHT.fields, T.StructField("batch", T.LongType())])).parquet(out_path)
    whole = F.struct(*[c for c in INSIGHT.names if c not in SERIES_KEY])
    newest = rows.groupBy(*SERIES_KEY).agg(F.max_by(whole, "batch").alias("newest"))
    return newest.select(*SERIES_KEY, "newest.*")
