"""Date parsing and formatting, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DAY_FIRST_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def parse_reading_date(text: Column) -> Column:
    """Date from page or stored text; NULL for anything unusable.

    After trimming blanks the text may be ``yyyy-MM-dd``,
    ``yyyy-MM-dd HH:mm:ss`` (the time is dropped, but must be a real time)
    or ``dd-MM-yyyy``. Impossible dates, empty text and NULL give NULL.
    """
    t = F.trim(text)
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(
            t.rlike(ISO_DATETIME),
            F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
        .when(t.rlike(DAY_FIRST_DATE), F.try_to_date(t, "dd-MM-yyyy"))
    )


def format_midnight(ts: Column) -> Column:
    """``yyyy-MM-dd 00:00:00`` text of a timestamp's date, whatever its time of day."""
    return F.date_format(F.to_date(ts), "yyyy-MM-dd 00:00:00")


def midnight(date: Column) -> Column:
    """A date as a zone-less timestamp at midnight, as the fact stores dates."""
    return date.cast("timestamp_ntz")
