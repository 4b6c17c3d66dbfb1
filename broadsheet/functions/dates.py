"""Parsing and filtering of publication dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PREFIX_PATTERN = r"^(?!0000)(\d{4}-\d{2}-\d{2})(?:[T ]|\z)"


def in_year(date: Column, year: int | None) -> Column:
    """Check whether `date` is in `year`. If `year` is None, all rows match, including null dates.

    Uses a range predicate because Parquet can skip row groups on a range but not on `year(date)`.
    """
    if year is None:
        return F.lit(True)
    year_start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    year_end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    return date.between(year_start, year_end)


def parse_iso_date(text: Column) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring time zones; null if invalid."""
    return F.regexp_extract(F.trim(text), _ISO_DATE_PREFIX_PATTERN, 1).try_cast("date")
