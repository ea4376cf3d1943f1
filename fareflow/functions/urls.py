"""Search URLs and the ``tfs`` search token, as native column expressions.

The token is the URL-safe, unpadded base64 of a fixed binary layout (hex
below; codes and dates go in as ASCII). It holds only for two-character
carriers, three-character airports and the Economy and Business cabins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://fares.example.test/travel/search"

# Token layout constants (hex): header, leg markers, trailer.
TOKEN_HEADER = "081c1002"
LEG_START = "1a22120a"
LEG_CARRIER = "3202"
LEG_FROM = "6a0708011203"
LEG_TO = "720708011203"
CABIN_MARKER = "400148"
TOKEN_TRAILER = "700182010b08ffffffffffffffffff01980101"
# Cabin byte of the token per cabin name.
CABIN_BYTES = {"Economy": "01", "Business": "03"}


def form_encode(text: Column) -> Column:
    """Form-encode text: keep ASCII letters, digits and ``-_.~``, space as ``+``,
    every other byte of the UTF-8 form as upper-case ``%XX``."""
    enc = F.url_encode(text)
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_url(base_url: str, depart: Column, arrive: Column) -> Column:
    """``base?q=<depart> to <arrive>&curr=USD``; NULL when a code is NULL."""
    return F.concat(F.lit(base_url + "?q="), form_encode(F.concat(depart, F.lit(" to "), arrive)), F.lit("&curr=USD"))


def _hex_text(c: Column) -> Column:
    return F.hex(F.encode(c, "UTF-8"))


def _leg(day: Column, carrier: Column, origin: Column, destination: Column) -> Column:
    return F.concat(
        F.lit(LEG_START),
        _hex_text(F.date_format(day, "yyyy-MM-dd")),
        F.lit(LEG_CARRIER),
        _hex_text(carrier),
        F.lit(LEG_FROM),
        _hex_text(origin),
        F.lit(LEG_TO),
        _hex_text(destination),
    )


def search_token(depart_day: Column, return_day: Column, carrier: Column, origin: Column, destination: Column, cabin: Column) -> Column:
    """The ``tfs`` token of a round trip; NULL for a cabin without a token byte."""
    cabin_byte = F.when(cabin == "Economy", F.lit(CABIN_BYTES["Economy"])).when(
        cabin == "Business", F.lit(CABIN_BYTES["Business"])
    )
    hex_token = F.concat(
        F.lit(TOKEN_HEADER),
        _leg(depart_day, carrier, origin, destination),
        _leg(return_day, carrier, destination, origin),
        F.lit(CABIN_MARKER),
        cabin_byte,
        F.lit(TOKEN_TRAILER),
    )
    b64 = F.base64(F.unhex(hex_token))
    return F.translate(b64, "+/=\r\n", "-_")


def request_url(base_url: str, token: Column) -> Column:
    return F.concat(F.lit(base_url + "?tfs="), token, F.lit("&curr=USD"))


TFS_PATTERN = r"^(.*?[?&]tfs=)([^&#]*)(.*)$"


def rewrite_cabin_token(url: Column, cabin: Column) -> Column:
    """For Business requests, replace ``SAF`` with ``SAN`` inside the tfs value only."""
    has = url.rlike(TFS_PATTERN)
    rewritten = F.concat(
        F.regexp_extract(url, TFS_PATTERN, 1),
        F.replace(F.regexp_extract(url, TFS_PATTERN, 2), F.lit("SAF"), F.lit("SAN")),
        F.regexp_extract(url, TFS_PATTERN, 3),
    )
    return F.when((cabin == "Business") & has, rewritten).otherwise(url)
