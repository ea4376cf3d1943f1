"""The fare fact over JDBC: a range-split scan and a validated, staged append.

The scan splits one airline's rows into ``num_partitions`` id ranges with
bound predicates. Each predicate is half-open and the first and last take
everything below and above the bounds (NULL ids go to the first), so every
row is read exactly once however the bounds are chosen.

The append validates rows (no NULL load-key part), writes them to a staging
table with the target's column types, then moves them into the target in one
statement. Spark writes each task's rows in one transaction, so a task that
fails leaves none of them behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.fact import conform_fact
from fareflow.schemas import FACT_NAMES, LOAD_KEY

def id_range_predicates(lower: int, upper: int, num_partitions: int, column: str = "id") -> list[str]:
    """Half-open ranges covering every value of ``column``, NULL included."""
    if num_partitions <= 1 or upper <= lower:
        return ["1 = 1"]
    step = max(1, (upper - lower) // num_partitions)
    cuts = [lower + step * i for i in range(1, num_partitions)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def scan_fares_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    airline_id: int,
    properties: dict[str, str],
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """One airline's stored fare rows, read in parallel id ranges.

    ``bounds`` are the id range to split (the table's min and max id are
    fetched with one pushed-down aggregate if not given).
    """
    airline_filter = f"airline_id = {int(airline_id)}"
    if bounds is None:
        query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table} WHERE {airline_filter}) b"
        row = spark.read.jdbc(url, query, properties=properties).first()
        bounds = (row[0] or 0, row[1] or 0)
    preds = [f"({airline_filter}) AND ({p})" for p in id_range_predicates(bounds[0], bounds[1], num_partitions)]
    df = spark.read.jdbc(url, table, predicates=preds, properties=properties)
    return conform_fact(df.toDF(*[c.lower() for c in df.columns]))


def valid_fare_rows(batch: DataFrame) -> DataFrame:
    """Rows whose load key has no NULL part; the others would fail and are skipped."""
    cond = F.lit(True)
    for c in LOAD_KEY:
        cond = cond & F.col(c).isNotNull()
    return conform_fact(batch).where(cond)


def sink_fares_jdbc(
    batch: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    staging_table: str | None = None,
    batch_size: int = 10000,
) -> int:
    """Append the valid rows of ``batch`` to ``table`` through a staging table.

    The staging table is created with the column types of ``table`` and
    dropped at the end, so values are limited by the target only. Returns the
    number of rows appended. An empty batch leaves the table as it was.
    """
    rows = valid_fare_rows(batch)
    spark = batch.sparkSession
    staging = staging_table or f"{table}_staging_{uuid.uuid4().hex[:8]}"
    create, insert, drop = staging_statements(table, staging)
    _execute(spark, url, properties, create)
    try:
        rows.write.mode("append").option("batchsize", batch_size).jdbc(url, staging, properties=properties)
        n = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {staging}) c", properties=properties).first()[0]
        if n:
            _execute(spark, url, properties, insert)
    finally:
        _execute(spark, url, properties, drop)
    return int(n)


def staging_statements(table: str, staging: str) -> tuple[str, str, str]:
    """Statements that create an empty staging table like ``table``, append its rows, and drop it."""
    cols = ", ".join(FACT_NAMES)
    return (
        f"CREATE TABLE {staging} AS SELECT {cols} FROM {table} WHERE 1 = 0",
        f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}",
        f"DROP TABLE {staging}",
    )


def _execute(spark: SparkSession, url: str, properties: dict[str, str], sql: str) -> None:
    """Run one statement on the database, from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(sql)
        conn.commit()
        stmt.close()
    finally:
        conn.close()
