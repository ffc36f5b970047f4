"""Parsing of timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss.
_STRICT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"


def parse_timestamp(text: Column) -> Column:
    """Wall-clock timestamp from ``yyyy-MM-dd HH:mm:ss`` (``T`` allowed as the
    separator) or a bare ``yyyy-MM-dd`` (midnight); null unless the text has
    that form and names a real date and time."""
    return F.when(text.rlike(_STRICT), text.try_cast("timestamp_ntz"))


def _digits(text: Column, start: int, length: int) -> Column:
    part = F.substring(text, start, length)
    return F.when(part.rlike(r"^\d+$"), part.cast("int"))


def text_date_parts(text: Column) -> dict[str, Column]:
    """Year, month, day and hour sliced from text positions 1, 6, 9 and 12.

    Text shorter than 10 characters gives no date parts and shorter than 13
    no hour; a slice that is not all digits is null. Dates are not checked.
    """
    length = F.length(text)
    return {
        "year": F.when(length >= 10, _digits(text, 1, 4)),
        "month": F.when(length >= 10, _digits(text, 6, 2)),
        "day": F.when(length >= 10, _digits(text, 9, 2)),
        "hour": F.when(length >= 13, _digits(text, 12, 2)),
    }
