"""SQL pieces shared by the planning checks: the planning work list and the token URL.

DuckDB dialect, over views named like the tables. The planning airline is
the one with the most zone rows, as in the planning queries' default.
"""

from __future__ import annotations


def _leg_sql(day: str, carrier: str, a: str, b: str) -> str:
    return (
        f"'1a22120a' || hex(strftime({day}, '%Y-%m-%d')) || '3202' || hex({carrier}) || '6a0708011203' || hex({a})"
        f" || '720708011203' || hex({b})"
    )


def token_url_sql(depart: str, ret: str, carrier: str, origin: str, destination: str, cabin_byte: str) -> str:
    """DuckDB text of the search URL built from the token layout (for the SQL checks)."""
    hex_token = (
        f"'081c1002' || {_leg_sql(depart, carrier, origin, destination)} || {_leg_sql(ret, carrier, destination, origin)}"
        f" || '400148' || {cabin_byte} || '700182010b08ffffffffffffffffff01980101'"
    )
    b64 = f"replace(replace(replace(to_base64(unhex({hex_token})), '+', '-'), '/', '_'), '=', '')"
    return f"'https://fares.example.test/travel/search?tfs=' || {b64} || '&curr=USD'"


PLANNING_WORKLIST_SQL = """
WITH planning_airline AS (
  SELECT airline_id FROM zone_airports WHERE airline_id IS NOT NULL
  GROUP BY airline_id ORDER BY count(*) DESC, airline_id LIMIT 1
),
worklist AS (
  SELECT za.zone_id, za.depart_airport_set, za.arrive_airport_set
  FROM zone_airports za JOIN zones z ON z.id = za.zone_id JOIN zone_cabins zc ON zc.zone_id = za.zone_id
  WHERE za.airline_id = (SELECT airline_id FROM planning_airline)
    AND za.min_stops = 0 AND za.max_stops = 0 AND zc.cabin_id = 1 AND zc.is_valid = 1
    AND z.zone_category_id IN (1, 2)
    AND NOT EXISTS (SELECT 1 FROM flight_availability f WHERE f.zone_id = za.zone_id
                    GROUP BY f.zone_id HAVING count(f.id) > 1000)
)"""
