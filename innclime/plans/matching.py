"""Jobs that expose the intermediate steps between raw records and means as tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.counts import coalesce_zero, weighted_count
from innclime.functions.geohash import NO_CELL, point_to_cell, cell_to_geohash
from innclime.functions.keys import composite_key
from innclime.functions.temperature import is_finite, mean_c, mean_f
from innclime.operators.arrival import (
    join_cell_readings,
    select_with_role_prefix,
    paired_date_counts,
    anti_join_readings,
)
from innclime.operators.cells import (
    CELL_DAY_KEYS,
    TOTALS_COLUMNS,
    with_initial_totals,
    filter_to_place_cells,
    located,
    measured,
)
from innclime.operators.days import filter_valid_days
from innclime.operators.hotels import with_cell
from innclime.operators.joins import fan_out_join, join_null_safe, cross_join_periods
from innclime.operators.ordered import running_totals, split_hot_groups
from innclime.operators.window_totals import compute_match_totals
from innclime.schemas import DAY_COLUMNS, HOTEL_COLUMNS
from innclime.sources.tables import read_table


def reading_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed reading's geohash and the cell/date key used to join it to hotels."""
    readings = read_table(spark, data_dir, "weather_feed")
    with_cell_id = readings.withColumn("cell_id", point_to_cell("lat", "lng"))
    join_key = F.when(F.col("cell_id") != NO_CELL, composite_key("cell", "wthr_date"))
    with_geohash = with_cell_id.withColumn("cell", cell_to_geohash("cell_id"))
    return with_geohash.select("msg_id", "cell", join_key.alias("cell_key"))


def hotel_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join hotel and valid day records, adding null temperatures and cell and hotel keys."""
    hotels = select_with_role_prefix(
        read_table(spark, data_dir, "hotel_feed"), "hotel", *HOTEL_COLUMNS
    )
    days = select_with_role_prefix(
        filter_valid_days(read_table(spark, data_dir, "day_feed")), "day", *DAY_COLUMNS
    )
    return cross_join_periods(hotels, days, ["hotel_msg_id"]).select(
        "hotel_msg_id",
        "day_msg_id",
        *HOTEL_COLUMNS,
        *DAY_COLUMNS,
        F.lit(None).cast("double").alias("avg_tmpr_f"),
        F.lit(None).cast("double").alias("avg_tmpr_c"),
        composite_key("geohash", "wthr_date").alias("cell_key"),
        composite_key("hotel_id", "wthr_date").alias("hotel_key"),
    )


def hotel_day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each hotel-day to its feed readings, with one null row for an unmatched hotel-day."""
    hotels = _hotels(spark, data_dir)
    days = _days(spark, data_dir)
    readings = _readings(located(read_table(spark, data_dir, "weather_feed")), hotels)
    spine = cross_join_periods(hotels.select("cell_id").distinct(), days, ["cell_id"])
    unmatched = join_null_safe(
        spine, readings.select(*CELL_DAY_KEYS).distinct(), CELL_DAY_KEYS, "left_anti"
    )
    cell_readings = join_null_safe(readings, days, ["wthr_date"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    return fan_out_join(
        hotels, cell_readings, ["cell_id"], ["hotel_msg_id"], ["weather_msg_id"]
    ).select(
        "hotel_msg_id",
        "day_msg_id",
        "weather_msg_id",
        "hotel_id",
        "wthr_date",
        "avg_tmpr_f",
        "avg_tmpr_c",
    )


def hotel_reading_interval_join(
    spark: SparkSession, data_dir: str, keep_unmatched: bool = False
) -> DataFrame:
    """Join hotel records to readings in the same cell that arrived within ten days of them.

    ``keep_unmatched`` makes it a left join: an unmatched record gets one row with null readings.
    """
    hotels = _hotels(spark, data_dir, "geohash")
    readings = _readings(located(read_table(spark, data_dir, "weather_feed")), hotels)
    joined = join_cell_readings(hotels, readings)
    if keep_unmatched:
        unmatched = anti_join_readings(hotels, "hotel_us", readings, ["cell_id"])
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.select(
        "hotel_msg_id",
        "weather_msg_id",
        "hotel_id",
        F.col("geohash").alias("cell"),
        "wthr_date",
        "avg_tmpr_c",
        (F.col("weather_us") - F.col("hotel_us")).alias("lag_us"),
    )


def hotel_reading_interval_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join hotel records to readings in the same cell that arrived within ten days of them."""
    return hotel_reading_interval_join(spark, data_dir, keep_unmatched=True)


def running_mean_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running means per cell and date after each reading, in topic order."""
    readings = with_initial_totals(located(read_table(spark, data_dir, "weather_feed")))
    masked = readings.withColumns(
        {name: F.when(is_finite("avg_tmpr_c"), F.col(name)) for name in TOTALS_COLUMNS}
    )
    chunked = split_hot_groups(masked, CELL_DAY_KEYS, ["msg_id"])
    return running_totals(
        chunked, CELL_DAY_KEYS, ["msg_id"], {name: name for name in TOTALS_COLUMNS}
    ).select(
        "msg_id",
        cell_to_geohash("cell_id").alias("cell"),
        "wthr_date",
        coalesce_zero("n"),
        mean_f().alias("running_tmpr_f"),
        mean_c().alias("running_tmpr_c"),
    )


def join_window_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates and matches dropped by the ten-day join window for each hotel."""
    hotels = _hotels(spark, data_dir)
    days = _days(spark, data_dir)
    readings = _readings(measured(read_table(spark, data_dir, "weather_feed")), hotels)

    cell_day_counts = join_null_safe(
        readings.groupBy(*CELL_DAY_KEYS).count(), days, ["wthr_date"]
    )
    cell_counts = cell_day_counts.groupBy("cell_id").agg(
        F.sum("count").alias("unlimited")
    )
    unbounded_counts = fan_out_join(hotels, cell_counts, ["cell_id"], ["hotel_msg_id"])
    partial_counts = (
        paired_date_counts(hotels, days)
        .unionByName(unbounded_counts.select("hotel_id", "unlimited"), True)
        .unionByName(
            compute_match_totals(hotels, days, readings).select("hotel_id", "n"), True
        )
    )
    n_dates = days.select("wthr_date").distinct().agg(F.count("*")).scalar()
    return (
        partial_counts.groupBy("hotel_id")
        .agg(
            *(
                weighted_count(name).alias(name)
                for name in ("unlimited", "n_paired", "n")
            )
        )
        .select(
            "hotel_id",
            n_dates.alias("n_dates"),
            (n_dates - F.col("n_paired")).alias("n_dates_lost"),
            F.col("unlimited").alias("n_matches"),
            (F.col("unlimited") - F.col("n")).alias("n_matches_lost"),
        )
    )


def _hotels(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    records = with_cell(read_table(spark, data_dir, "hotel_feed"))
    return select_with_role_prefix(records, "hotel", "hotel_id", "cell_id", *columns)


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_with_role_prefix(
        filter_valid_days(read_table(spark, data_dir, "day_feed")), "day", "wthr_date"
    )


def _readings(readings: DataFrame, hotels: DataFrame) -> DataFrame:
    return select_with_role_prefix(
        filter_to_place_cells(readings, hotels),
        "weather",
        *CELL_DAY_KEYS,
        "avg_tmpr_f",
        "avg_tmpr_c",
    )
