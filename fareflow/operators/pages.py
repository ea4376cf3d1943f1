"""Stored search pages to price readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.pages import (
    DATE_CLASS,
    PRICE_CLASS,
    attribute,
    blank_to_null,
    elements_with_class,
    start_tags,
)
from fareflow.operators.lookups import distinct_requests
from fareflow.schemas import QUOTE_NAMES


def extract_page_fields(
    pages: DataFrame, date_class: str = DATE_CLASS, price_class: str = PRICE_CLASS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Departure text, return text and price label of each page.

    The first and second date elements give the two dates (their trimmed
    ``data-value``, NULL if missing or empty); the first price element gives
    the label (its ``aria-label``, unchanged). Later price elements are
    alternatives and are ignored. Columns named in ``keep`` are passed on.
    """
    tags = pages.select("seq", "request_id", "step", "reading", *keep, start_tags(F.col("html")).alias("tags"))
    dates = elements_with_class(F.col("tags"), date_class)
    prices = elements_with_class(F.col("tags"), price_class)
    return tags.select(
        "seq",
        "request_id",
        "step",
        "reading",
        blank_to_null(attribute(F.try_element_at(dates, F.lit(1)), "data-value")).alias("dept_date_raw"),
        blank_to_null(attribute(F.try_element_at(dates, F.lit(2)), "data-value")).alias("return_date_raw"),
        attribute(F.try_element_at(prices, F.lit(1)), "aria-label").alias("label"),
        *keep,
    )


def readings_from_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Quote-shaped readings built from page snapshots.

    Per (request_id, step): the reading-1 snapshot gives first_label and the
    reading-2 snapshot second_label (lowest seq when a reading repeats); the
    date texts come from reading 1, else reading 2; every such step moved
    (nav_ok true). Request fields come from the search requests; pages of an
    unknown request give no rows. The step's seq is its lowest snapshot seq.
    """
    fields = extract_page_fields(pages, keep=("captured_at",))
    snap = fields.groupBy("request_id", "step", "reading").agg(
        F.min(F.struct("seq", "dept_date_raw", "return_date_raw", "label")).alias("s"),
        F.min("captured_at").alias("captured_at"),
    )
    per_step = snap.groupBy("request_id", "step").agg(
        F.min(F.when(F.col("reading") == 1, F.col("s"))).alias("r1"),
        F.min(F.when(F.col("reading") == 2, F.col("s"))).alias("r2"),
        F.min("captured_at").alias("captured_at"),
    )
    first = F.coalesce(F.col("r1"), F.col("r2"))
    reqs = distinct_requests(requests).select("request_id", "airline_id", "depart", "arrive", "cabin", "sample_date")
    out = (
        per_step.join(reqs, "request_id", "inner")
        .select(
            F.least(F.col("r1.seq"), F.col("r2.seq")).alias("seq"),
            "request_id",
            "step",
            F.lit(True).alias("nav_ok"),
            "airline_id",
            "depart",
            "arrive",
            "cabin",
            "sample_date",
            "captured_at",
            first["dept_date_raw"].alias("dept_date_raw"),
            first["return_date_raw"].alias("return_date_raw"),
            F.col("r1.label").alias("first_label"),
            F.col("r2.label").alias("second_label"),
        )
    )
    return out.select(*QUOTE_NAMES)
