"""Calendar helpers: months are represented by their first day, as a ``date``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the month of a date; NULL stays NULL."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def days_until(as_of: str, col: Column | str) -> Column:
    """Whole days from a date column to the fixed date ``as_of`` (negative if later)."""
    return F.datediff(F.lit(as_of).cast("date"), F.col(col) if isinstance(col, str) else col)


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
