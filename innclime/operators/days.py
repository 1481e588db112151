"""The list of days to report on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.functions.dates import parse_date
from innclime.schemas import DAY_COLUMNS, DAY_KEY


def unique_days(readings: DataFrame) -> DataFrame:
    """Return the distinct combinations of date string and partition values."""
    return readings.select(*DAY_COLUMNS).distinct()


def filter_valid_days(day_records: DataFrame) -> DataFrame:
    """Keep the day records whose message key is ``DAY_KEY``."""
    return day_records.filter(F.col("msg_key") == DAY_KEY)


def distinct_date_strings(day_records: DataFrame) -> DataFrame:
    """Return the distinct date strings in the day list, including null and invalid ones."""
    return filter_valid_days(day_records).select("wthr_date").distinct()


def distinct_valid_dates(day_records: DataFrame) -> DataFrame:
    """Return the distinct valid dates in the day list."""
    dates = filter_valid_days(day_records).select(
        parse_date("wthr_date").alias("wthr_date")
    )
    return dates.dropna().distinct()
