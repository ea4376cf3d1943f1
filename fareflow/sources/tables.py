"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareflow.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass
class Dimensions:
    """The lookup tables used to resolve readings."""

    airports: DataFrame
    airlines: DataFrame
    cabins: DataFrame
    currencies: DataFrame
    zone_airports: DataFrame


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    return Dimensions(
        airports=read_table(spark, data_dir, "airports"),
        airlines=read_table(spark, data_dir, "airlines"),
        cabins=read_table(spark, data_dir, "cabins"),
        currencies=read_table(spark, data_dir, "currencies"),
        zone_airports=read_table(spark, data_dir, "zone_airports"),
    )
