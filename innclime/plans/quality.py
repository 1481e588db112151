"""Jobs that check weather data quality and measure its impact on the means."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.counts import weighted_count
from innclime.functions.dates import parse_date, split_date_parts
from innclime.functions.geohash import NO_CELL, point_to_cell, cell_to_geohash
from innclime.functions.temperature import (
    finite_or_null,
    is_finite,
    to_celsius,
    to_fahrenheit,
)
from innclime.operators.cells import CELL_DAY_KEYS, filter_to_place_cells, located
from innclime.operators.days import distinct_date_strings
from innclime.operators.hotels import deduplicate_hotels, join_hotels_by_cell, with_cell
from innclime.operators.joins import join_null_safe
from innclime.operators.outliers import find_outliers
from innclime.schemas import DAY_COLUMNS, DAY_KEY, READING_COLUMNS
from innclime.sources.tables import read_table


def date_parts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive's date strings into parts, and flag readings in the wrong partition."""
    day_counts = (
        read_table(spark, data_dir, "weather_archive").groupBy(*DAY_COLUMNS).count()
    )
    year, month, day = split_date_parts("wthr_date")
    date = parse_date("wthr_date")
    status = (
        F.when(date.isNull(), "bad_date")
        .when(_has_partition_mismatch(), "misfiled")
        .otherwise("ok")
    )
    return day_counts.select(
        *DAY_COLUMNS,
        year.alias("split_year"),
        month.alias("split_month"),
        day.alias("split_day"),
        date.alias("calendar_date"),
        status.alias("status"),
        F.col("count").alias("n_rows"),
    )


def temperature_unit_repair(
    spark: SparkSession, data_dir: str, tolerance_f: float = 1.0
) -> DataFrame:
    """Fill a missing Fahrenheit or Celsius value from the other, and flag mismatches."""
    fahrenheit = finite_or_null("avg_tmpr_f")
    celsius = finite_or_null("avg_tmpr_c")
    status = (
        F.when(fahrenheit.isNull() & celsius.isNull(), "missing")
        .when(fahrenheit.isNull(), "filled_f")
        .when(celsius.isNull(), "filled_c")
        .when(F.abs(fahrenheit - to_fahrenheit(celsius)) > tolerance_f, "mismatch")
        .otherwise("ok")
    )
    return read_table(spark, data_dir, "weather_feed").select(
        "msg_id",
        F.coalesce(fahrenheit, to_fahrenheit(celsius)).alias("avg_tmpr_f"),
        F.coalesce(celsius, to_celsius(fahrenheit)).alias("avg_tmpr_c"),
        status.alias("status"),
    )


def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive readings by cell and outcome: used in a hotel mean, or the exclusion reason."""
    reading_counts = (
        read_table(spark, data_dir, "weather_archive")
        .groupBy(
            point_to_cell("lat", "lng").alias("cell_id"),
            "wthr_date",
            is_finite("avg_tmpr_c").alias("is_measured"),
        )
        .count()
    )
    hotel_cells = (
        with_cell(read_table(spark, data_dir, "hotel_feed"))
        .select("cell_id")
        .distinct()
    )
    dates = distinct_date_strings(read_table(spark, data_dir, "day_feed"))
    flagged = join_null_safe(
        reading_counts.join(
            hotel_cells.withColumn("has_hotel", F.lit(True)), "cell_id", "left"
        ),
        dates.withColumn("is_listed", F.lit(True)),
        ["wthr_date"],
        "left",
    )
    outcome = (
        F.when(F.col("cell_id") == NO_CELL, "no_cell")
        .when(F.col("has_hotel").isNull(), "no_hotel")
        .when(F.col("is_listed").isNull(), "unlisted_date")
        .when(~F.col("is_measured"), "no_temperature")
        .otherwise("used")
    )
    return (
        flagged.groupBy("cell_id", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("n_readings"),
            F.count_distinct("wthr_date").alias("n_dates"),
        )
        .select(
            cell_to_geohash("cell_id").alias("cell"), "outcome", "n_readings", "n_dates"
        )
    )


def day_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dates in the day feed with the dates in the archive."""
    readings = read_table(spark, data_dir, "weather_archive")
    day_records = read_table(spark, data_dir, "day_feed")
    count_label = F.when(F.col("msg_key") == DAY_KEY, "n_listed").otherwise(
        "n_wrong_key"
    )
    labelled_dates = readings.select(
        "wthr_date", F.lit("n_readings").alias("counts_in")
    ).union(day_records.select("wthr_date", count_label))
    count_columns = ("n_readings", "n_listed", "n_wrong_key")
    status = (
        F.when(F.col("n_listed") == 0, "unlisted")
        .when(F.col("n_readings") == 0, "no_weather")
        .when(F.col("n_listed") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        labelled_dates.groupBy("wthr_date")
        .agg(
            *(
                F.count_if(F.col("counts_in") == name).alias(name)
                for name in count_columns
            )
        )
        .withColumn("status", status)
    )


def archive_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's data quality by date.

    Counts duplicates, missing temperatures, invalid coordinates and partition mismatches.
    """
    reading_counts = (
        read_table(spark, data_dir, "weather_archive").groupBy(*READING_COLUMNS).count()
    )
    has_cell = F.col("cell_id") != NO_CELL
    checks = {
        "n_no_c": ~is_finite("avg_tmpr_c"),
        "n_no_f": ~is_finite("avg_tmpr_f"),
        "n_bad_coordinates": ~has_cell,
        "n_origin": (F.col("lat") == 0) & (F.col("lng") == 0),
        "n_misfiled": _has_partition_mismatch(),
    }
    return (
        reading_counts.withColumn("cell_id", point_to_cell("lat", "lng"))
        .groupBy("wthr_date")
        .agg(
            weighted_count("count").alias("n_rows"),
            F.sum(F.col("count") - 1).alias("n_repeats"),
            *(
                weighted_count("count", condition).alias(name)
                for name, condition in checks.items()
            ),
            F.count_distinct(F.when(has_cell, F.col("cell_id"))).alias("n_cells"),
        )
    )


def missing_as_zero_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in hotel means caused by treating missing temperatures as 0 degrees."""
    hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"))
    readings = filter_to_place_cells(
        located(read_table(spark, data_dir, "weather_archive")), hotels
    )
    means = readings.groupBy(*CELL_DAY_KEYS).agg(
        F.count("*").alias("n_readings"),
        F.count_if(~is_finite("avg_tmpr_c")).alias("n_missing"),
        F.avg(F.coalesce(finite_or_null("avg_tmpr_c"), F.lit(0.0))).alias(
            "mean_as_zero_c"
        ),
        F.avg(finite_or_null("avg_tmpr_c")).alias("mean_skipped_c"),
    )
    biased_means = means.filter(F.col("n_missing") > 0).withColumn(
        "bias_c", F.col("mean_as_zero_c") - F.col("mean_skipped_c")
    )
    return join_hotels_by_cell(hotels, biased_means).drop("cell_id")


def reading_outliers(
    spark: SparkSession, data_dir: str, min_readings: int = 5, tolerance_c: float = 10.0
) -> DataFrame:
    """Find outlier readings that deviate from their cell/date median and bias hotel means."""
    outliers = find_outliers(
        read_table(spark, data_dir, "weather_archive"), min_readings, tolerance_c
    )
    return outliers.select(
        cell_to_geohash("cell_id").alias("cell"),
        "wthr_date",
        "lat",
        "lng",
        "avg_tmpr_c",
        "n",
        "median_c",
        "deviation_c",
    )


def _has_partition_mismatch() -> Column:
    """Return true where the partition values do not match ``wthr_date``, or any value is null."""
    dash = F.lit("-")
    partition_date = F.concat("wthr_year", dash, "wthr_month", dash, "wthr_day")
    return F.coalesce(partition_date != F.col("wthr_date"), F.lit(True))
