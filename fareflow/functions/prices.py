"""Price label parsing and fare arithmetic, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency text the search page puts after the amount.
CURRENCY_SUFFIX = "US dollars"


def parse_price_label(label: Column, strip_separators: bool = False) -> Column:
    """Whole US dollars from a label such as ``412.99 US dollars``.

    Every ``US dollars`` is removed and blanks trimmed; the rest must be
    digits, optionally followed by ``.`` and digits. The value is truncated
    (412.99 gives 412). Anything else, including ``1,234`` unless
    ``strip_separators`` is set, gives NULL rather than an error.
    """
    text = F.trim(F.replace(label, F.lit(CURRENCY_SUFFIX), F.lit("")))
    if strip_separators:
        text = F.replace(text, F.lit(","), F.lit(""))
    whole = F.regexp_extract(text, r"^([0-9]+)", 1)
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"), whole.try_cast("bigint"))


def lowest_observed_price(first_fare: Column, second_fare: Column) -> tuple[Column, Column]:
    """``(fare, price_ok)``: the lower reading, or 0 and false if either is missing."""
    ok = first_fare.isNotNull() & second_fare.isNotNull()
    fare = F.when(ok, F.least(first_fare, second_fare)).otherwise(F.lit(0).cast("bigint"))
    return fare, ok


def mean_cents_expr(sum_col: str, n_col: str) -> Column:
    """Mean ``sum_col / n_col`` rounded half up to two places, as decimal(12,2).

    Integer arithmetic only, ``100 * (s div n) + (200 * (s mod n) + n) div (2 * n)``,
    so it never overflows and never meets a binary fraction (1.005 stays exact).
    Both columns must be positive.
    """
    cents = (
        f"(100 * ({sum_col} div {n_col}) + (200 * pmod({sum_col}, {n_col}) + {n_col}) div (2 * {n_col}))"
    )
    return F.expr(f"CAST(CAST({cents} AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2))")
