"""Date and TIMESTAMP_NTZ helpers. Results are independent of the session and system time zones."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indexes gives the number of months between them."""
    return F.year(date_col) * 12 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def wall_clock(moment: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. `lit(moment)` would interpret the value in the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values, as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def as_instant(moment: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC. Watermarks need a TIMESTAMP, and a plain cast would skip hours at DST gaps."""
    return F.timestamp_seconds(
        seconds_between(wall_clock(datetime(1970, 1, 1)), moment)
    )
