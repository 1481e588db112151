"""Expressions for message keys, topic partitions and join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key has two slash-separated components. A null component is written as the string "null".
SEPARATOR = "/"
NULL_TEXT = "null"

WEATHER_PARTITIONS = 8


def format_key_part(column: str) -> Column:
    """Cast a key component to string, replacing null with ``NULL_TEXT``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_TEXT))


def composite_key(first: str, second: str) -> Column:
    """Build the non-null key ``first/second``, such as ``hotel_id/date`` or ``cell/date``."""
    return F.concat(format_key_part(first), F.lit(SEPARATOR), format_key_part(second))


def key_prefix(key: str) -> Column:
    """Return the substring before the first slash, or null if there is no slash."""
    return F.when(F.col(key).contains(SEPARATOR), F.substring_index(key, SEPARATOR, 1))


def key_date_text(key: str) -> Column:
    """Return the substring after the first slash, or null if there is no slash."""
    separator_pos = F.instr(key, SEPARATOR)
    return F.when(separator_pos > 0, F.substr(key, separator_pos + 1))


def key_suffix(key: str) -> Column:
    """Return the substring after the last slash, or null if there is no slash."""
    return F.when(F.col(key).contains(SEPARATOR), F.substring_index(key, SEPARATOR, -1))


def day_partition(day: str, partitions: int = WEATHER_PARTITIONS) -> Column:
    """Map a day of the month to a topic partition; null (default partitioning) if non-numeric."""
    return F.when(
        F.col(day).rlike(r"\A[0-9]{1,9}\z"), F.col(day).try_cast("int") % partitions
    )


def normalise_text(column: str) -> Column:
    """Trim spaces and lowercase the string, returning null if the result is empty."""
    trimmed = F.trim(column)
    return F.when(trimmed != "", F.lower(trimmed))
