"""CSV and Parquet readers and writers for requests, work lists, reports and exports.

CSV is written and read with RFC 4180 quoting (a quote inside a field is
doubled), a header line and a declared schema; nothing is inferred and no
text is trimmed. Every writer writes a folder of part files, one per task,
so no write funnels through a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.schemas import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    REQUEST_FILE_SCHEMA,
    ROUTE_FILE_SCHEMA,
    ZONE_ROUTE_FILE_SCHEMA,
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _located(spark: SparkSession, path: str):
    """A path and its file system, as the cluster's Hadoop client sees them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    fs, p = _located(spark, path)
    return bool(fs.exists(p))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a declared schema. A missing path is an error, not an empty result."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)


def read_requests_csv(spark: SparkSession, path: str) -> DataFrame:
    """The four-column request file (url, depart, arrive, cabin), all text as written."""
    return read_csv(spark, path, REQUEST_FILE_SCHEMA)


def write_requests_csv(requests: DataFrame, path: str) -> None:
    """Overwrite the request file with the requested rows."""
    write_csv(requests.select("url", F.col("origin").alias("depart"), F.col("destination").alias("arrive"), "cabin"), path)


def write_rejects_csv(rejects: DataFrame, path: str) -> None:
    """Overwrite the file of routes that could not be requested."""
    write_csv(rejects.select("origin", "destination"), path)


def stage_routes(worklist: DataFrame, path: str, with_zone: bool = False) -> None:
    """Overwrite the staged work list (origin, destination[, zone_id first])."""
    cols = [F.col("depart_airport_set").alias("origin"), F.col("arrive_airport_set").alias("destination")]
    if with_zone:
        cols = [F.col("zone_id")] + cols
    write_csv(worklist.select(*cols), path)


def read_routes(spark: SparkSession, path: str, with_zone: bool = False) -> DataFrame:
    return read_csv(spark, path, ZONE_ROUTE_FILE_SCHEMA if with_zone else ROUTE_FILE_SCHEMA)


def run_stamp(run_time: dt.datetime) -> str:
    """``yyyyMMdd_HHmmss`` of the run time, 24-hour and zero-padded."""
    return run_time.strftime("%Y%m%d_%H%M%S")


def export_fares(fares: DataFrame, root: str, run_time: dt.datetime) -> DataFrame:
    """Write all 46 columns under ``root/run_stamp=<stamp>`` and read that export back.

    Exports of other stamps stay untouched; writing a stamp again replaces
    only that stamp's folder (dynamic partition overwrite).
    """
    stamp = run_stamp(run_time)
    out = fares.select(*[F.col(n).cast(t) for n, t in FACT_COLUMNS], F.lit(stamp).alias("run_stamp"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_stamp").parquet(root)
    schema = T.StructType(FACT_SCHEMA.fields + [T.StructField("run_stamp", T.StringType())])
    return (
        fares.sparkSession.read.schema(schema)
        .option("basePath", root)
        .parquet(f"{root.rstrip('/')}/run_stamp={stamp}")
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back: computed once, lineage cut."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_insights_csv(insights: DataFrame, path: str) -> None:
    """Insights as CSV, the period list written as JSON text in one column."""
    write_csv(insights.withColumn("blackout_periods", F.to_json("blackout_periods")), path)
