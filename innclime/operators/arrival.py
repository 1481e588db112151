"""The ten-day arrival window used by the streaming joins.

A hotel record and a day record form a *pair* if they arrived within the window of each other. The
pair's timestamp is the later arrival time. It *matches* the readings for its cell and date that
arrived within the window of that timestamp. Window bounds are inclusive.

Inputs are expected to come from ``select_with_role_prefix``, with role hotel, day or weather.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.functions.dates import to_micros, period_start
from innclime.operators.cells import CELL_DAY_KEYS
from innclime.operators.joins import fan_out_join, join_null_safe, cross_join_periods

WINDOW = timedelta(days=10)
WINDOW_US = to_micros(WINDOW)

# Columns that identify a pair, in the sort order used to pick the earliest.
PAIR_COLUMNS = ("paired_us", "hotel_msg_id", "day_msg_id")


def select_with_role_prefix(records: DataFrame, role: str, *columns: str) -> DataFrame:
    """Select the message id as ``<role>_msg_id``, arrival time as ``<role>_us`` and ``columns``."""
    msg_id_sql = f"msg_id as {role}_msg_id"
    arrival_sql = f"unix_micros(arrived_at) as {role}_us"
    return records.selectExpr(msg_id_sql, arrival_sql, *columns)


def within_window(first_us: str, second_us: str) -> Column:
    """Return whether two timestamps are at most ``WINDOW`` apart, in either direction."""
    return F.expr(f"abs({first_us} - {second_us}) <= {WINDOW_US}")


def filter_within_window(hotel_days: DataFrame) -> DataFrame:
    """Keep the hotel-day rows within the arrival window and add their timestamp ``paired_us``."""
    paired = hotel_days.filter(within_window("hotel_us", "day_us"))
    return paired.withColumn("paired_us", F.greatest("hotel_us", "day_us"))


def join_hotel_days(hotels: DataFrame, days: DataFrame) -> DataFrame:
    """Return all pairs of hotel and day records that arrived within the window of each other."""
    return filter_within_window(cross_join_periods(hotels, days, ["hotel_msg_id"]))


def paired_date_counts(hotels: DataFrame, days: DataFrame) -> DataFrame:
    """Count the distinct paired dates per ``hotel_id`` as ``n_paired``.

    The pairs are never materialized. Each record maps to an arrival range in the small day list,
    so a hotel has few distinct ranges however often it was sent. The list is filtered by those.
    """
    day_list = (
        days.agg(F.collect_set(F.struct("day_us", "wthr_date"))).scalar().alias("days")
    )
    in_window_sql = f"filter(days.day_us, us -> abs(us - hotel_us) <= {WINDOW_US})"
    ranges = F.expr(
        f"collect_set((array_min({in_window_sql}) as low, array_max({in_window_sql}) as high)) as ranges"
    )
    paired_days_sql = (
        "filter(days, day -> exists(ranges, r -> day.day_us between r.low and r.high))"
    )
    per_hotel = (
        hotels.select("*", day_list)
        .groupBy("hotel_id")
        .agg(ranges)
        .select("*", day_list)
    )
    return per_hotel.selectExpr(
        "hotel_id", f"size(array_distinct({paired_days_sql}.wthr_date)) as n_paired"
    )


def join_new_hotel_days(hotels: DataFrame, days: DataFrame) -> DataFrame:
    """Return the ``join_hotel_days`` pairs flagged ``new_hotel`` or ``new_day``."""
    old_hotel_pairs = join_hotel_days(
        hotels.filter("not new_hotel"), days.filter("new_day")
    )
    return join_hotel_days(hotels.filter("new_hotel"), days).union(old_hotel_pairs)


def join_cell_readings(
    hotels: DataFrame,
    readings: DataFrame,
    reach_us: int = WINDOW_US,
    keys: Sequence[str] = ("cell_id",),
) -> DataFrame:
    """Join each hotel record to the readings in its cell that arrived within ``reach_us`` of it.

    The join key includes a time bucket, so records far apart in time are never compared. Skewed
    cells are salted on both sides.
    """
    bucket = period_start(F.col("hotel_us"), reach_us)
    bucketed_hotels = hotels.withColumn(
        "_period", F.explode(F.array(bucket - reach_us, bucket, bucket + reach_us))
    )
    bucketed_readings = readings.withColumn(
        "_period", period_start(F.col("weather_us"), reach_us)
    )
    joined = fan_out_join(
        bucketed_hotels,
        bucketed_readings,
        [*keys, "_period"],
        ["hotel_msg_id"],
        ["weather_msg_id"],
    )
    return joined.filter(f"abs(hotel_us - weather_us) <= {reach_us}").drop("_period")


def join_new_cell_readings(
    hotels: DataFrame, readings: DataFrame, reach_us: int = WINDOW_US
) -> DataFrame:
    """Return the ``join_cell_readings`` rows flagged ``new_hotel`` or ``new_weather``.

    The flag is part of the join key, so two old rows are never joined.
    """
    accepted_flags = F.expr("explode(if(new_hotel, array(true, false), array(true)))")
    keyed_hotels = hotels.withColumn("new_weather", accepted_flags)
    return join_cell_readings(
        keyed_hotels, readings, reach_us, keys=["cell_id", "new_weather"]
    )


def anti_join_readings(
    df: DataFrame,
    time_us_column: str,
    readings: DataFrame,
    keys: Sequence[str] = CELL_DAY_KEYS,
    ahead_us: int = WINDOW_US,
) -> DataFrame:
    """Keep rows with no reading for their key from ``WINDOW`` before to ``ahead_us`` after them.

    That interval includes the start or end of every window-sized time bucket it overlaps, so only
    each bucket's first and last arrival need checking, however many readings a key has.
    """
    arrival_bounds = readings.groupBy(
        *keys, period_start(F.col("weather_us"), WINDOW_US)
    ).agg(F.min("weather_us").alias("first_us"), F.max("weather_us").alias("last_us"))
    interval = (F.col(time_us_column) - WINDOW_US, F.col(time_us_column) + ahead_us)
    has_reading = F.col("first_us").between(*interval) | F.col("last_us").between(
        *interval
    )
    return join_null_safe(df, arrival_bounds, keys, "left_anti", has_reading)
