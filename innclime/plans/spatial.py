"""Spatial alternatives to joining hotels to weather on their declared geohash cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.counts import coalesce_zero
from innclime.functions.geohash import point_to_cell, is_valid_coordinate
from innclime.functions.temperature import mean_c
from innclime.operators.cells import (
    sum_columns,
    with_initial_totals,
    cell_day_totals,
    daily_means,
    measured,
    filter_valid_dates,
)
from innclime.operators.days import distinct_valid_dates
from innclime.operators.finest import FINE, finest_means
from innclime.operators.hotels import (
    build_cell_calendar,
    deduplicate_hotels,
    densify_hotel_periods,
    join_hotels_by_cell,
)
from innclime.operators.joins import fan_out_join, lookup_join
from innclime.operators.neighbours import (
    totals_with_neighbour_fallback,
    fill_from_neighbours,
    find_nearby_cells,
)
from innclime.operators.proximity import (
    PLACE_COLUMNS,
    POINT_COLUMNS,
    find_nearest_points,
    prefilter_nearby_points,
    join_within_radius,
)
from innclime.operators.sizes import small_tasks
from innclime.session import tasks_for_rows
from innclime.sources.folders import materialize
from innclime.sources.tables import read_table


def hotel_neighbour_cell_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill hotel-days that have no readings in their own cell with the neighbouring cells' mean."""
    hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"))
    dates = distinct_valid_dates(read_table(spark, data_dir, "day_feed"))
    readings = read_table(spark, data_dir, "weather_archive")
    totals = filter_valid_dates(cell_day_totals(readings, find_nearby_cells(hotels, 1)))
    origin = F.coalesce("origin", F.lit("none")).alias("origin")
    filled = densify_hotel_periods(
        hotels, dates, totals_with_neighbour_fallback(totals, hotels)
    )
    return filled.select("hotel_id", "wthr_date", origin, coalesce_zero("n"), mean_c())


def cell_gap_spreading(
    spark: SparkSession, data_dir: str, max_hops: int = 5
) -> DataFrame:
    """Fill missing hotel temperatures by propagating daily means up to ``max_hops`` cells outward."""
    hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"))
    means = materialize(daily_means(read_table(spark, data_dir, "weather_archive")))
    filled = fill_from_neighbours(
        means, materialize(find_nearby_cells(hotels, max_hops)), max_hops
    )
    hotel_days = densify_hotel_periods(
        hotels, means.select("wthr_date").distinct(), filled
    )
    return hotel_days.select("hotel_id", "wthr_date", "hops", "avg_tmpr_c")


def hotel_finest_cell_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match weather by hotel coordinates, at the finest geohash precision with readings that day."""
    hotels = deduplicate_hotels(
        read_table(spark, data_dir, "hotel_feed"), PLACE_COLUMNS
    ).select("hotel_id", point_to_cell(*PLACE_COLUMNS, FINE).alias("cell_id"))
    calendar = build_cell_calendar(
        hotels, distinct_valid_dates(read_table(spark, data_dir, "day_feed"))
    )
    readings = read_table(spark, data_dir, "weather_archive")
    hotel_days = join_hotels_by_cell(hotels, finest_means(hotels, calendar, readings))
    return hotel_days.select(
        "hotel_id", "wthr_date", "cell", coalesce_zero("n"), "avg_tmpr_c"
    )


def hotel_nearest_point(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Find each hotel's nearest measurement point and flag whether it is in the hotel's cell."""
    hotels = deduplicate_hotels(
        read_table(spark, data_dir, "hotel_feed"), PLACE_COLUMNS
    )
    points = (
        measured(read_table(spark, data_dir, "weather_archive"))
        .select(*POINT_COLUMNS)
        .distinct()
    )
    nearest_points = find_nearest_points(_distinct_locations(hotels), points, radius_km)
    same_cell = F.when(
        F.col("lat").isNotNull(), point_to_cell(*POINT_COLUMNS) == F.col("cell_id")
    )
    return lookup_join(
        hotels, nearest_points, PLACE_COLUMNS, ["hotel_id"], "left"
    ).select("hotel_id", *POINT_COLUMNS, "distance_km", same_cell.alias("same_cell"))


def hotel_radius_temperature(
    spark: SparkSession, data_dir: str, radius_km: float = 20.0
) -> DataFrame:
    """Estimate each hotel's daily temperature by inverse distance weighting within ``radius_km``.

    Each point's daily values are collected by month before the distance join, so distances are
    computed once per month instead of once per day. The task count scales with locations and dates.
    """
    hotels = deduplicate_hotels(
        read_table(spark, data_dir, "hotel_feed"), PLACE_COLUMNS
    )
    locations = materialize(_distinct_locations(hotels))
    readings = measured(read_table(spark, data_dir, "weather_archive"))
    nearby = with_initial_totals(
        prefilter_nearby_points(readings, locations, radius_km)
    )
    point_days = filter_valid_dates(
        nearby.groupBy(*POINT_COLUMNS, "wthr_date").agg(*sum_columns(["n", "sum_c"]))
    )
    point_months = point_days.groupBy(
        *POINT_COLUMNS, F.trunc("wthr_date", "month").alias("month")
    ).agg(F.collect_list(F.struct("wthr_date", mean_c())).alias("days"))
    with small_tasks(readings):
        point_months = materialize(point_months)
    n_dates = point_months.select(F.explode("days.wthr_date")).distinct().count()
    n_tasks = tasks_for_rows(spark, locations.count() * n_dates)
    weight = 1 / F.greatest("distance_km", F.lit(1.0))
    location_means = (
        join_within_radius(locations, point_months, radius_km, n_tasks)
        .select(*PLACE_COLUMNS, weight.alias("weight"), "days")
        .select(*PLACE_COLUMNS, "weight", F.inline("days"))
        .groupBy(*PLACE_COLUMNS, "wthr_date")
        .agg(
            F.count("*").alias("n_points"),
            (F.sum(F.col("weight") * F.col("avg_tmpr_c")) / F.sum("weight")).alias(
                "avg_tmpr_c"
            ),
        )
    )
    hotel_days = fan_out_join(
        hotels, location_means, PLACE_COLUMNS, ["hotel_id"], tasks=n_tasks
    )
    return hotel_days.select("hotel_id", "wthr_date", "n_points", "avg_tmpr_c")


def _distinct_locations(hotels: DataFrame) -> DataFrame:
    """Return the distinct valid hotel coordinates, so that each location is looked up only once."""
    return (
        hotels.filter(is_valid_coordinate(*PLACE_COLUMNS))
        .select(*PLACE_COLUMNS)
        .distinct()
    )
