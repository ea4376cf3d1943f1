"""Small helpers the corpus operators share: word splitting, stored steps, row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.session import run_folder

# Words are runs of anything but the six ASCII white-space characters.
SPACE_CLASS = r"[\x20\x09-\x0D]+"
WORD_CLASS = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts lineage: a lost executor costs the tasks it ran, not the steps
    before them, and a table that several later steps read is computed once.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/{name}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], column: str, weight: str | None = None) -> DataFrame:
    """Add a 0-based running position over ``order`` without a single-task window.

    Rows are range-partitioned and sorted; each partition counts from the
    total of the partitions before it. With ``weight``, positions are running
    sums of that column over all earlier rows instead of row counts. Only one
    total per partition meets in one place.
    """
    from pyspark.sql import Window

    ranged = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()),
        "numbered",
    )
    amount = F.col(weight) if weight else F.lit(1)
    totals = ranged.groupBy("_part").agg(F.sum(amount).alias("_total"))
    before = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(F.broadcast(before), "_part")
        .withColumn(column, (F.col("_before") + F.col("_inside")).cast("long"))
        .drop("_part", "_before", "_inside")
    )


# A table of up to this many short rows takes some tens of MB on an executor.
BROADCAST_ROWS = 300_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a stored table of short rows for broadcasting if it has few rows.

    Joined with whole texts, a small table so saves shuffling the texts; a
    large one is returned as it is and joined by a shuffle.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
