"""Search requests for the work list: URLs, tokens and request rejects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.urls import (
    DEFAULT_BASE_URL,
    request_url,
    rewrite_cabin_token,
    search_token,
    search_url,
)
from fareflow.operators.lookups import distinct_requests
from fareflow.operators.zones import match_airline_option

TOKEN_CABINS = ("Economy", "Business")


def build_search_url(requests: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The plain search URL of each request's route."""
    reqs = distinct_requests(requests)
    return reqs.select(
        "request_id", "depart", "arrive", search_url(base_url, F.col("depart"), F.col("arrive")).alias("search_url")
    )


def _supported(origin, destination, carrier, cabin):
    return (
        (F.length(origin) == 3)
        & (F.length(destination) == 3)
        & (F.length(carrier) == 2)
        & cabin.isin(list(TOKEN_CABINS))
    )


def build_search_requests(
    worklist: DataFrame,
    depart_day: dt.date,
    return_day: dt.date,
    carrier: str,
    cabin: str,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """A token URL for every work-list route whose airport sets are single codes."""
    d, r = F.lit(depart_day).cast("date"), F.lit(return_day).cast("date")
    origin, dest = F.col("depart_airport_set"), F.col("arrive_airport_set")
    ok = _supported(origin, dest, F.lit(carrier), F.lit(cabin))
    return worklist.where(ok).select(
        "zone_id",
        origin.alias("origin"),
        dest.alias("destination"),
        F.lit(cabin).alias("cabin"),
        request_url(base_url, search_token(d, r, F.lit(carrier), origin, dest, F.lit(cabin))).alias("url"),
    )


def rewrite_request_cabins(requests: DataFrame) -> DataFrame:
    """Each request's URL with the Business cabin marker set inside its token."""
    reqs = distinct_requests(requests)
    return reqs.select("request_id", "cabin", rewrite_cabin_token(F.col("url"), F.col("cabin")).alias("url_out"))


def airline_parameters(airlines: DataFrame, cabins: DataFrame, airline_id: int, cabin_id: int):
    """``(known, carrier, cabin_name)`` of the planning airline and cabin (two tiny lookups)."""
    a = airlines.where(F.col("id") == F.lit(airline_id)).agg(F.count(F.lit(1)).alias("n"), F.min("carrier").alias("c")).first()
    c = cabins.where(F.col("id") == F.lit(cabin_id)).agg(F.min("name").alias("name")).first()
    return (a.n > 0, a.c, c.name)


def plan_requests(
    worklist: DataFrame,
    zone_airports: DataFrame,
    airlines: DataFrame,
    options: DataFrame,
    cabin: str | None,
    carrier: str | None,
    depart_day: dt.date,
    return_day: dt.date,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """One planned request (or reject) per work-list row.

    ``worklist`` holds zone_id, origin and destination; ``cabin`` is the
    planning cabin's name and ``carrier`` the airline's code. A route is
    rejected with 'no_airline_option' when the search page offered no option
    naming the zone's airline, else with 'unsupported_route' when the token
    cannot encode it; otherwise it is 'requested' with its URL.
    """
    wanted = zone_airports.join(worklist.select("zone_id"), "zone_id", "left_semi")
    matches = match_airline_option(wanted, airlines, options).select("zone_id", F.col("label").alias("_label"))
    rows = worklist.join(matches, "zone_id", "left")
    origin, dest = F.col("origin"), F.col("destination")
    cab, carrier_col = F.lit(cabin).cast("string"), F.lit(carrier).cast("string")
    d, r = F.lit(depart_day).cast("date"), F.lit(return_day).cast("date")
    reason = F.when(F.col("_label").isNull(), F.lit("no_airline_option")).when(
        ~F.coalesce(_supported(origin, dest, carrier_col, cab), F.lit(False)), F.lit("unsupported_route")
    )
    url = request_url(base_url, search_token(d, r, carrier_col, origin, dest, cab))
    return rows.select(
        "origin",
        "destination",
        cab.alias("cabin"),
        F.when(reason.isNull(), F.lit("requested")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), url).alias("url"),
    )
