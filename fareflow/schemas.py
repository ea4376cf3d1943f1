"""Declared schemas, column orders and fixed values of the fare data model.

Every table is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
B = T.BooleanType()
NTZ = T.TimestampNTZType()
TS = T.TimestampType()


def _struct(cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# The fare fact, in stored column order.
FACT_COLUMNS = [
    ("id", L),
    ("airline_id", L),
    ("dept_arpt_id", L),
    ("arrv_arpt_id", L),
    ("sample_datetime", NTZ),
    ("search_by_cabin_class", S),
    ("dept_datetime", NTZ),
    ("arrv_datetime", NTZ),
    ("fare_class", S),
    ("fare", L),
    ("aircraft", S),
    ("flight_number1", I),
    ("flight_number2", I),
    ("flight_number3", I),
    ("flight_number4", I),
    ("operating_airline1", S),
    ("operating_airline2", S),
    ("operating_airline3", S),
    ("operating_airline4", S),
    ("connecting_arpt1", L),
    ("connecting_arpt2", L),
    ("connecting_arpt3", L),
    ("stops1", I),
    ("stops2", I),
    ("stops3", I),
    ("stops4", I),
    ("availability_comment", S),
    ("economy_seat_available", I),
    ("economy_fare", L),
    ("executive_seat_available", I),
    ("executive_fare", L),
    ("intl_economy_lowest_avail", I),
    ("intl_economy_flexible_avail", I),
    ("intl_executive_lowest_avail", I),
    ("intl_executive_flexible_avail", I),
    ("economy_fare1", L),
    ("economy_fare2", L),
    ("economy_fare3", L),
    ("economy_fare4", L),
    ("economy_fare5", L),
    ("executive_fare1", L),
    ("executive_fare2", L),
    ("airline_name", S),
    ("currency_id", L),
    ("zone_id", L),
    ("cabin_id", L),
]
FACT_NAMES = [n for n, _ in FACT_COLUMNS]
FACT_SCHEMA = _struct(FACT_COLUMNS)

# Older loaders wrote the fact without these three ids.
LEGACY_MISSING = ["currency_id", "zone_id", "cabin_id"]

# Values the loader writes into every new fact row (NULL for absent text).
LOADER_FIXED_VALUES = {
    "fare_class": "2301",
    "aircraft": None,
    "flight_number1": 1,
    "flight_number2": 0,
    "flight_number3": 0,
    "flight_number4": 0,
    "operating_airline2": None,
    "operating_airline3": None,
    "operating_airline4": None,
    "connecting_arpt1": 0,
    "connecting_arpt2": 0,
    "connecting_arpt3": 0,
    "stops1": 0,
    "stops2": 0,
    "stops3": 0,
    "stops4": 0,
    "availability_comment": None,
    "economy_seat_available": 0,
    "economy_fare": None,
    "executive_seat_available": 0,
    "executive_fare": 0,
    "intl_economy_lowest_avail": 1,
    "intl_economy_flexible_avail": 0,
    "intl_executive_lowest_avail": 0,
    "intl_executive_flexible_avail": 0,
    "economy_fare1": 0,
    "economy_fare2": 0,
    "economy_fare3": 0,
    "economy_fare4": 0,
    "economy_fare5": 0,
    "executive_fare1": 0,
    "executive_fare2": 0,
}

SCHEMAS = {
    "airports": _struct([("id", L), ("code", S)]),
    "airlines": _struct([("id", L), ("name", S), ("carrier", S)]),
    "cabins": _struct([("id", L), ("name", S)]),
    "currencies": _struct([("id", L), ("code", S)]),
    "zones": _struct([("id", L), ("zone_category_id", I)]),
    "zone_airports": _struct(
        [
            ("zone_id", L),
            ("airline_id", L),
            ("depart_airport_set", S),
            ("arrive_airport_set", S),
            ("min_stops", I),
            ("max_stops", I),
        ]
    ),
    "zone_cabins": _struct([("zone_id", L), ("cabin_id", L), ("is_valid", I)]),
    "airline_options": _struct([("zone_id", L), ("position", I), ("label", S)]),
    "search_requests": _struct(
        [
            ("request_id", L),
            ("url", S),
            ("depart", S),
            ("arrive", S),
            ("cabin", S),
            ("airline_id", L),
            ("seed_depart", D),
            ("seed_return", D),
            ("sample_date", D),
        ]
    ),
    "quotes": _struct(
        [
            ("seq", L),
            ("request_id", L),
            ("step", I),
            ("nav_ok", B),
            ("airline_id", L),
            ("depart", S),
            ("arrive", S),
            ("cabin", S),
            ("sample_date", D),
            ("captured_at", TS),
            ("dept_date_raw", S),
            ("return_date_raw", S),
            ("first_label", S),
            ("second_label", S),
        ]
    ),
    "quote_pages": _struct(
        [
            ("seq", L),
            ("request_id", L),
            ("step", I),
            ("reading", I),
            ("captured_at", TS),
            ("html", S),
        ]
    ),
    "flight_availability": FACT_SCHEMA,
}

QUOTE_NAMES = [f.name for f in SCHEMAS["quotes"].fields]

# Request file written by planning and read by loading.
REQUEST_FILE_SCHEMA = _struct([("url", S), ("depart", S), ("arrive", S), ("cabin", S)])
# Route work list staged by planning.
ROUTE_FILE_SCHEMA = _struct([("origin", S), ("destination", S)])
ZONE_ROUTE_FILE_SCHEMA = _struct([("zone_id", L), ("origin", S), ("destination", S)])

# A fare series: one airline's prices for one directed route and cabin.
SERIES_KEY = ["airline_id", "dept_arpt_id", "arrv_arpt_id", "cabin_id"]
# The loader's uniqueness key in the fact.
LOAD_KEY = ["dept_datetime", "dept_arpt_id", "arrv_arpt_id", "cabin_id"]

# Rows of normalised readings, the loader's candidates.
CANDIDATE_COLUMNS = [
    ("request_id", L),
    ("step", I),
    ("seq", L),
    ("airline_id", L),
    ("dept_arpt_id", L),
    ("arrv_arpt_id", L),
    ("cabin_id", L),
    ("currency_id", L),
    ("zone_id", L),
    ("cabin", S),
    ("airline_name", S),
    ("sample_date", D),
    ("dept_date", D),
    ("return_date", D),
    ("fare", L),
    ("price_ok", B),
    ("date_ok", B),
]
CANDIDATE_NAMES = [n for n, _ in CANDIDATE_COLUMNS]

INSIGHT_PERIOD = T.StructType(
    [T.StructField("start_date", D, True), T.StructField("end_date", D, True)]
)

# Placeholder departure date some loaders stored for unreadable dates.
SENTINEL_DATE = "1900-01-01"
