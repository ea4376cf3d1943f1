"""Route planning over the zone tables: eligibility, saturation, airline options.

A zone is one airline's directed route. Its airport "sets" are passed on as
stored and never split. Joins here are inner equi-joins on the zone id and
keep every matching combination, as the stored tables may repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.fact import saturated_zones
from fareflow.operators.lookups import with_airline_name

PLANNING_CABIN_ID = 1
PLANNING_CATEGORIES = (1, 2)
SATURATION_LIMIT = 1000


def join_zone_tables(zone_airports: DataFrame, zones: DataFrame, zone_cabins: DataFrame) -> DataFrame:
    """Every combination of zone_airports, zones and zone_cabins rows with one zone id."""
    z = zones.select(F.col("id").alias("zone_id"), "zone_category_id")
    return (
        zone_airports.join(z, "zone_id", "inner")
        .join(zone_cabins, "zone_id", "inner")
        .select(
            "zone_id",
            "airline_id",
            "depart_airport_set",
            "arrive_airport_set",
            "min_stops",
            "max_stops",
            "zone_category_id",
            "cabin_id",
            "is_valid",
        )
    )


def filter_eligible_zones(
    zone_airports: DataFrame,
    zones: DataFrame,
    zone_cabins: DataFrame,
    airline_id: int,
    min_stops: int = 0,
    max_stops: int = 0,
    cabin_id: int = PLANNING_CABIN_ID,
    categories=PLANNING_CATEGORIES,
) -> DataFrame:
    """One airline's zones with exactly these stop bounds, a valid cabin and an allowed category.

    Each filter is applied to its own table before the joins, so the scans
    read only matching rows. NULL matches nothing. Repeats are kept.
    """
    za = zone_airports.where(
        (F.col("airline_id") == F.lit(airline_id))
        & (F.col("min_stops") == F.lit(min_stops))
        & (F.col("max_stops") == F.lit(max_stops))
    ).select("zone_id", "depart_airport_set", "arrive_airport_set")
    z = zones.where(F.col("zone_category_id").isin(list(categories))).select(F.col("id").alias("zone_id"))
    zc = zone_cabins.where((F.col("cabin_id") == F.lit(cabin_id)) & (F.col("is_valid") == 1)).select("zone_id")
    return za.join(z, "zone_id", "inner").join(zc, "zone_id", "inner")


def route_worklist(eligible: DataFrame, fact: DataFrame, limit: int = SATURATION_LIMIT) -> DataFrame:
    """Eligible zones less those already saturated with stored fares.

    An anti-join, not ``NOT IN``: fact rows with a NULL zone form no zone and
    never exclude anything, however many there are.
    """
    full = saturated_zones(fact, limit).select("zone_id")
    return eligible.join(full, "zone_id", "left_anti")


def match_airline_option(zone_airports: DataFrame, airlines: DataFrame, options: DataFrame) -> DataFrame:
    """Per zone, the lowest-position option whose label contains the airline's name.

    Case-sensitive substring match on the text as stored. Ties on position go
    to the smaller label. No match, no options or an unknown airline give NULL.
    """
    zone_airline = zone_airports.groupBy("zone_id").agg(F.min("airline_id").alias("airline_id"))
    named = with_airline_name(zone_airline, airlines).select("zone_id", "airline_id", "airline_name")
    hits = (
        options.where(F.col("label").isNotNull())
        .join(named.select("zone_id", "airline_name").where(F.col("airline_name").isNotNull()), "zone_id")
        .where(F.col("label").contains(F.col("airline_name")))
        .groupBy("zone_id")
        .agg(F.min(F.struct("position", "label")).alias("best"))
    )
    return named.join(hits, "zone_id", "left").select(
        "zone_id", "airline_id", "airline_name", F.col("best.position").alias("position"), F.col("best.label").alias("label")
    )
