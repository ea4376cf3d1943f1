"""Dimension lookups: codes and names to ids, exactly as stored.

A lookup table can hold one code under several ids. Every lookup first
reduces the table to one row per key text, keeping the smallest id, so a
lookup join never multiplies rows and always picks the same id. Keys are
compared exactly: no trimming, case folding or Unicode normalisation.

The reduced tables have one row per distinct code or name; Spark's
broadcast threshold and adaptive execution decide at run time whether they
are shipped whole to every task or joined by a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The currency every search is priced in.
SEARCH_CURRENCY = "USD"

# (dimension name, key column) of the lookup tables that map text to ids.
KEYED_DIMENSIONS = [("airports", "code"), ("cabins", "name"), ("currencies", "code")]


def id_per_key(dim: DataFrame, key: str, key_alias: str | None = None) -> DataFrame:
    """One row per key text with the smallest id carrying it (NULL keys dropped)."""
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(key_alias or key))
        .agg(F.min("id").alias("id"))
    )


def key_census(dimension: str, dim: DataFrame, key: str) -> DataFrame:
    """Per key text: smallest id, number of ids and their ascending list."""
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_text"))
        .agg(
            F.min("id").alias("id"),
            F.count_distinct("id").alias("ids"),
            F.array_sort(F.collect_set("id")).alias("id_list"),
        )
        .withColumn("dimension", F.lit(dimension))
    )


def first_match_per_key(airports: DataFrame, cabins: DataFrame, currencies: DataFrame) -> DataFrame:
    """One row per dimension and key text: the id lookups use and how many ids share it."""
    tables = {"airports": airports, "cabins": cabins, "currencies": currencies}
    parts = [key_census(name, tables[name], key) for name, key in KEYED_DIMENSIONS]
    return reduce(DataFrame.unionByName, parts).select("dimension", "key_text", "id", "ids")


def duplicate_dimension_codes(airports: DataFrame, cabins: DataFrame, currencies: DataFrame) -> DataFrame:
    """Key texts held by two or more ids, with the ids and the one lookups choose."""
    tables = {"airports": airports, "cabins": cabins, "currencies": currencies}
    parts = [key_census(name, tables[name], key) for name, key in KEYED_DIMENSIONS]
    return (
        reduce(DataFrame.unionByName, parts)
        .where(F.col("ids") >= 2)
        .select("dimension", "key_text", F.col("id_list").alias("ids"), F.col("id").alias("chosen_id"))
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated rows of a request are identical copies."""
    return requests.dropDuplicates(["request_id"])


def with_airport_ids(df: DataFrame, airports: DataFrame, depart: str = "depart", arrive: str = "arrive") -> DataFrame:
    """Add ``dept_arpt_id`` and ``arrv_arpt_id`` resolved from the two codes."""
    ids = id_per_key(airports, "code")
    dep = ids.select(F.col("code").alias("_dep_code"), F.col("id").alias("dept_arpt_id"))
    arr = ids.select(F.col("code").alias("_arr_code"), F.col("id").alias("arrv_arpt_id"))
    return (
        df.join(dep, F.col(depart) == F.col("_dep_code"), "left")
        .join(arr, F.col(arrive) == F.col("_arr_code"), "left")
        .drop("_dep_code", "_arr_code")
    )


def with_cabin_id(df: DataFrame, cabins: DataFrame, cabin: str = "cabin") -> DataFrame:
    ids = id_per_key(cabins, "name").select(F.col("name").alias("_cabin_name"), F.col("id").alias("cabin_id"))
    return df.join(ids, F.col(cabin) == F.col("_cabin_name"), "left").drop("_cabin_name")


def with_currency_id(df: DataFrame, currencies: DataFrame, currency: str = "currency") -> DataFrame:
    ids = id_per_key(currencies, "code").select(F.col("code").alias("_cur_code"), F.col("id").alias("currency_id"))
    return df.join(ids, F.col(currency) == F.col("_cur_code"), "left").drop("_cur_code")


def with_airline_name(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name`` (as stored) and ``airline_known``."""
    names = airlines.groupBy(F.col("id").alias("_airline_id")).agg(F.min("name").alias("airline_name"))
    return (
        df.join(names, F.col("airline_id") == F.col("_airline_id"), "left")
        .withColumn("airline_known", F.col("_airline_id").isNotNull())
        .drop("_airline_id")
    )


def with_zone_id(df: DataFrame, zone_airports: DataFrame, depart: str = "depart", arrive: str = "arrive") -> DataFrame:
    """Add the smallest zone of the row's airline with exactly these airport sets."""
    zones = zone_airports.groupBy(
        F.col("airline_id").alias("_z_airline"),
        F.col("depart_airport_set").alias("_z_dep"),
        F.col("arrive_airport_set").alias("_z_arr"),
    ).agg(F.min("zone_id").alias("zone_id"))
    cond = (
        (F.col("airline_id") == F.col("_z_airline"))
        & (F.col(depart) == F.col("_z_dep"))
        & (F.col(arrive) == F.col("_z_arr"))
    )
    return df.join(zones, cond, "left").drop("_z_airline", "_z_dep", "_z_arr")


def url_parameter(url, name: str):
    """Raw value of one query parameter of a URL, as written; NULL when absent."""
    pattern = rf"[?&]{name}=([^&#]*)"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def lookup_airport_ids(requests: DataFrame, airports: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests).select("request_id", "depart", "arrive")
    return with_airport_ids(reqs, airports).select(
        "request_id", "depart", "arrive", "dept_arpt_id", "arrv_arpt_id"
    ).withColumnRenamed("dept_arpt_id", "depart_arpt_id")


def lookup_cabin_id(requests: DataFrame, cabins: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests).select("request_id", "cabin")
    return with_cabin_id(reqs, cabins).select("request_id", "cabin", "cabin_id")


def lookup_currency_id(requests: DataFrame, currencies: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests).select("request_id", url_parameter(F.col("url"), "curr").alias("currency"))
    return with_currency_id(reqs, currencies).select("request_id", "currency", "currency_id")


def lookup_airline_name(requests: DataFrame, airlines: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests).select("request_id", "airline_id")
    return with_airline_name(reqs, airlines).select(
        "request_id", "airline_id", "airline_name", F.col("airline_known").alias("known")
    )


def lookup_zone_id(requests: DataFrame, zone_airports: DataFrame) -> DataFrame:
    reqs = distinct_requests(requests).select("request_id", "airline_id", "depart", "arrive")
    return with_zone_id(reqs, zone_airports).select("request_id", "zone_id")
