"""Hotel transformations and joins from per-cell results to hotels.

All hotels in a cell share the same weather. Jobs therefore compute per cell and join the hotels
last, so that the large hotel-by-day result is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.functions.dates import arrival_time_us
from innclime.functions.geohash import geohash_to_cell, point_to_cell, cell_to_geohash
from innclime.operators.joins import fan_out_join, join_null_safe, cross_join_periods
from innclime.operators.ordered import running_totals, split_hot_groups, with_previous
from innclime.operators.records import first_by_key
from innclime.schemas import HOTEL_ATTRIBUTES


def with_cell(hotels: DataFrame) -> DataFrame:
    """Add ``cell_id``, derived from the supplied geohash. Coordinates are ignored."""
    return hotels.withColumn("cell_id", geohash_to_cell("geohash"))


def deduplicate_hotels(records: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``hotel_id``, with ``cell_id`` and ``columns`` from its first record."""
    return first_by_key(with_cell(records), ["hotel_id"], [*columns, "cell_id"])


def with_computed_geohash(hotels: DataFrame) -> DataFrame:
    """Add ``computed_geohash``, derived from the coordinates, or null if they are invalid."""
    hotels_with_cell = hotels.withColumn(
        "_cell", point_to_cell("latitude", "longitude")
    )
    return hotels_with_cell.withColumn(
        "computed_geohash", cell_to_geohash("_cell")
    ).drop("_cell")


def repair_geohash(hotels: DataFrame) -> DataFrame:
    """Recompute ``geohash`` from the coordinates where they are valid."""
    repaired = F.coalesce("computed_geohash", "geohash")
    return (
        with_computed_geohash(hotels)
        .withColumn("geohash", repaired)
        .select(hotels.columns)
    )


def join_hotels_by_cell(hotels: DataFrame, cell_results: DataFrame) -> DataFrame:
    """Join each hotel to the results for its cell."""
    return fan_out_join(hotels, cell_results, ["cell_id"], left_id=["hotel_id"])


def build_cell_calendar(hotels: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross join the distinct hotel cells with periods. Hotels without a cell share ``NO_CELL``."""
    return cross_join_periods(hotels.select("cell_id").distinct(), periods, ["cell_id"])


def densify_hotel_periods(
    hotels: DataFrame,
    periods: DataFrame,
    cell_results: DataFrame,
    period_column: str = "wthr_date",
) -> DataFrame:
    """Return one row per hotel and period, with its cell's values or nulls where there are none."""
    calendar = build_cell_calendar(hotels, periods)
    return join_hotels_by_cell(
        hotels,
        join_null_safe(calendar, cell_results, ["cell_id", period_column], "left"),
    )


def versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 hotel history, with one row per run of equal records in arrival order."""
    keys = ["hotel_id"]
    order_by = ["arrived_us", "msg_id"]
    ordered = split_hot_groups(records.select("*", arrival_time_us()), keys, order_by)
    has_changed = ~F.col("current").eqNullSafe(F.col("previous"))
    flagged = with_previous(ordered, keys, order_by, HOTEL_ATTRIBUTES).withColumn(
        "starts", has_changed.cast("int")
    )
    numbered = running_totals(flagged, keys, order_by, {"number": "starts"})

    # Also assign each version's first record to the previous version, to set its valid_to.
    version = F.col("number").cast("int")
    start_flag = F.col("starts").cast("int")
    exploded = numbered.withColumn(
        "version", F.explode(F.sequence(version - start_flag, version))
    )
    in_version = F.col("version") == version
    return (
        exploded.filter(F.col("version") > 0)
        .groupBy("hotel_id", "version")
        .agg(
            F.first(
                F.when(in_version & (start_flag == 1), F.col("current")), True
            ).alias("attributes"),
            F.min(F.when(in_version, F.col("arrived_at"))).alias("valid_from"),
            F.min(F.when(~in_version, F.col("arrived_at"))).alias("valid_to"),
            F.count_if(in_version).alias("n_records"),
        )
        .select(
            "hotel_id", "attributes.*", "version", "valid_from", "valid_to", "n_records"
        )
    )
