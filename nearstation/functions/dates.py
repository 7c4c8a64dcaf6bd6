"""Date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_date(text: Column) -> Column:
    """The date written exactly as ``YYYY-MM-DD``; null for anything else.

    Impossible calendar dates such as ``2019-02-29`` are null, and so are
    near misses such as ``2010-4-5`` or ``20150704``. The shape is checked
    by mapping every digit to 9, which is cheaper than a regular expression.
    """
    shape = F.translate(text, "0123456789", "9999999999")
    return F.when(shape == "9999-99-99", text.try_cast("date"))


def utc_date(ts: Column) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts))
