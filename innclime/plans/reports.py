"""Daily temperature reports per hotel. Hotels are deduplicated to the first record per id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innclime.functions.counts import coalesce_zero, weighted_count
from innclime.functions.keys import normalise_text
from innclime.functions.temperature import mean_c
from innclime.operators.cells import (
    sum_columns,
    cell_day_totals,
    daily_means,
    filter_valid_dates,
)
from innclime.operators.days import distinct_valid_dates
from innclime.operators.hotels import (
    build_cell_calendar,
    deduplicate_hotels,
    densify_hotel_periods,
    join_hotels_by_cell,
)
from innclime.operators.joins import fan_out_join, cross_join_periods
from innclime.operators.series import fill_by_interpolation, find_gaps, rolling_mean
from innclime.sources.tables import read_table


def hotel_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures and day counts per hotel and month, over the dates in the day feed."""
    hotels, means = _load_hotels_and_means(spark, data_dir)
    dates = _dates(spark, data_dir).withColumn(
        "month_start", F.trunc("wthr_date", "month")
    )
    months = dates.groupBy("month_start").agg(F.count("*").alias("n_days"))
    cell_stats = (
        means.join(dates, "wthr_date")
        .groupBy("cell_id", "month_start")
        .agg(
            F.count("*").alias("n_measured"),
            F.avg("avg_tmpr_c").alias("avg_tmpr_c"),
            F.min("avg_tmpr_c").alias("min_tmpr_c"),
            F.max("avg_tmpr_c").alias("max_tmpr_c"),
        )
    )
    return densify_hotel_periods(hotels, months, cell_stats, "month_start").select(
        "hotel_id",
        "month_start",
        "n_days",
        coalesce_zero("n_measured"),
        "avg_tmpr_c",
        "min_tmpr_c",
        "max_tmpr_c",
    )


def city_temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hotel temperatures to city, country and world level for each date in the day feed.

    Hotels are weighted equally. They are pre-aggregated to a count per city and cell.
    """
    hotels, means = _load_hotels_and_means(spark, data_dir, "country", "city")
    dates = _dates(spark, data_dir)
    city_keys = ["country", "city"]
    city_cells = hotels.groupBy(
        *(normalise_text(name).alias(name) for name in city_keys), "cell_id"
    ).count()
    cities = city_cells.groupBy(*city_keys).agg(F.sum("count").alias("n_hotels"))
    city_cell_means = fan_out_join(
        city_cells, means.join(dates, "wthr_date", "left_semi"), ["cell_id"], city_keys
    )
    weighted_sums = city_cell_means.select(
        *city_keys,
        "wthr_date",
        F.col("count").alias("n"),
        (F.col("count") * F.col("avg_tmpr_c")).alias("sum_c"),
    )
    partial_totals = cross_join_periods(cities, dates, city_keys).unionByName(
        weighted_sums, allowMissingColumns=True
    )

    grouping_sets = [[*city_keys, "wthr_date"], ["country", "wthr_date"], ["wthr_date"]]
    level = (
        F.when(F.grouping("country") == 1, "world")
        .when(F.grouping("city") == 1, "country")
        .otherwise("city")
    )
    totals = partial_totals.groupingSets(grouping_sets, *city_keys, "wthr_date").agg(
        level.alias("level"),
        weighted_count("n").alias("n"),
        *sum_columns(["n_hotels", "sum_c"]),
    )
    n_measured = F.col("n").alias("n_measured")
    return totals.select(
        "level", *city_keys, "wthr_date", "n_hotels", n_measured, mean_c()
    )


def hotel_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotel's rolling mean over seven calendar days, and the day-over-day change."""
    hotels, means = _load_hotels_and_means(spark, data_dir)
    return join_hotels_by_cell(hotels, rolling_mean(means, days=7)).select(
        "hotel_id",
        "wthr_date",
        "avg_tmpr_c",
        F.col("n_recent").alias("n_week_days"),
        F.col("recent_c").alias("week_tmpr_c"),
        "change_c",
    )


def hotel_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of day feed dates for which a hotel has no temperature."""
    hotels, means = _load_hotels_and_means(spark, data_dir)
    calendar = build_cell_calendar(hotels, _dates(spark, data_dir))
    return join_hotels_by_cell(hotels, find_gaps(calendar, means)).drop("cell_id")


def hotel_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each hotel's missing temperatures from the previous and next measured days."""
    hotels, means = _load_hotels_and_means(spark, data_dir)
    calendar = build_cell_calendar(hotels, _dates(spark, data_dir))
    return join_hotels_by_cell(hotels, fill_by_interpolation(calendar, means)).drop(
        "cell_id"
    )


def warmest_hotels_per_country(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top ``places`` warmest hotels per country and month, breaking ties by lowest id.

    Hotels in the same cell always tie, so only the lowest ids per cell are kept for the join. Spark
    also applies both rank limits within each task, which avoids one big sort for a large country.
    """
    hotels = deduplicate_hotels(
        read_table(spark, data_dir, "hotel_feed"), ["hotel_name", "country"]
    )
    eligible_hotels = hotels.withColumn("country", normalise_text("country")).dropna(
        subset="country"
    )
    rank_in_cell = F.row_number().over(
        Window.partitionBy("country", "cell_id").orderBy("hotel_id")
    )
    candidates = eligible_hotels.withColumn("seat", rank_in_cell).filter(
        F.col("seat") <= places
    )

    readings = read_table(spark, data_dir, "weather_archive")
    monthly_means = (
        filter_valid_dates(cell_day_totals(readings, hotels))
        .groupBy("cell_id", F.trunc("wthr_date", "month").alias("month_start"))
        .agg(*sum_columns(["n", "sum_c"]))
        .withColumns({"avg_tmpr_c": mean_c(), "warmth": F.round(mean_c(), 6)})
    )
    rank_window = Window.partitionBy("country", "month_start").orderBy(
        F.desc("warmth"), "hotel_id"
    )
    return (
        join_hotels_by_cell(candidates, monthly_means)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "country",
            "month_start",
            "place",
            "hotel_id",
            "hotel_name",
            "n",
            "avg_tmpr_c",
        )
    )


def _load_hotels_and_means(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"), columns)
    return hotels, daily_means(read_table(spark, data_dir, "weather_archive"), hotels)


def _dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_valid_dates(read_table(spark, data_dir, "day_feed"))
