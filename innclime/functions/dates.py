"""Date parsing and arrival time expressions.

Arrival times are compared as epoch microseconds, so window lengths are unaffected by the session
time zone or daylight saving time.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for malformed or invalid dates."""
    return F.expr(parse_date_sql(column))


def parse_date_sql(column: str) -> str:
    """Return the SQL expression for ``parse_date``."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({column} AS date) END"


def split_date_parts(column: str) -> tuple[Column, Column, Column]:
    """Split on dashes into year, month and day strings; null unless there are exactly 3 parts."""
    parts = F.split(column, "-")
    year, month, day = (F.when(F.size(parts) == 3, F.get(parts, i)) for i in range(3))
    return year, month, day


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def arrival_time_us() -> Column:
    """Return ``arrived_at`` in epoch microseconds, aliased as ``arrived_us``."""
    return F.expr("unix_micros(arrived_at) as arrived_us")


def period_start(timestamp_us: Column, period_us: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return timestamp_us - F.pmod(timestamp_us, F.lit(period_us))
