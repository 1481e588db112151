"""The main batch output: the mean temperature for every hotel on every listed day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innclime.functions.temperature import finite_or_null, mean_c, mean_f
from innclime.operators.cells import CELL_DAY_KEYS, TOTALS_COLUMNS, cell_day_totals
from innclime.operators.hotels import repair_geohash, with_cell
from innclime.operators.joins import fan_out_join, join_null_safe, cross_join_periods
from innclime.operators.records import first_by_key
from innclime.schemas import (
    DAY_COLUMNS,
    PARTITION_COLUMNS,
    HOTEL_ATTRIBUTES,
    HOTEL_COLUMNS,
)
from innclime.sources.folders import materialize

# A site groups hotels with the same weather: either a cell, or a hotel id spanning several cells.
_SITE_KEYS = ("pooled", "site_id")


def hotel_day_means(
    hotel_records: DataFrame,
    day_records: DataFrame,
    readings: DataFrame,
    missing_as_zero: bool = False,
    recompute_geohash: bool = False,
) -> DataFrame:
    """Compute the Celsius and Fahrenheit means and match count ``n`` per hotel id and date string.

    Equivalent to cross joining hotel and day records, then joining readings on cell and date.
    Duplicate records count each time, an id with several geohashes pools their cells, and names
    come from the first record. The full join is never materialized: readings are pre-aggregated
    per cell and date, and duplicates become weights.

    ``missing_as_zero`` treats a reading's missing numeric values as 0, like the message decoder.
    ``recompute_geohash`` locates hotels by their coordinates instead of the supplied geohash.
    """
    if missing_as_zero:
        numeric_columns = ("lng", "lat", "avg_tmpr_f", "avg_tmpr_c")
        readings = readings.withColumns(
            {c: F.coalesce(finite_or_null(c), F.lit(0.0)) for c in numeric_columns}
        )
    records = with_cell(
        repair_geohash(hotel_records) if recompute_geohash else hotel_records
    )
    days = first_by_key(
        day_records, ["wthr_date"], PARTITION_COLUMNS, F.count("*").alias("n_listed")
    )
    hotels, site_cells = _build_sites(records)

    cell_days = cross_join_periods(site_cells, days, _SITE_KEYS)
    site_days = (
        join_null_safe(
            cell_days, cell_day_totals(readings, site_cells), CELL_DAY_KEYS, "left"
        )
        .groupBy(*_SITE_KEYS, *days.columns)
        .agg(
            *(
                F.expr(f"sum({column} * weight) as {column}")
                for column in TOTALS_COLUMNS
            )
        )
    )
    n_matches = F.coalesce("n", F.lit(0)) * F.col("n_copies") * F.col("n_listed")
    return fan_out_join(hotels, site_days, _SITE_KEYS, left_id=["hotel_id"]).select(
        *HOTEL_COLUMNS, *DAY_COLUMNS, mean_f(), mean_c(), n_matches.alias("n")
    )


class IncompleteOutputError(RuntimeError):
    """Raised when an output does not contain exactly one row per hotel and date."""


def verify_complete(hotel_days: DataFrame, hotels: DataFrame, days: DataFrame) -> None:
    """Raise unless the row and distinct key counts both equal hotel ids times date strings."""

    def count_distinct(df: DataFrame, *columns: str) -> Column:
        return df.select(*columns).distinct().agg(F.count("*")).scalar()

    n_rows, n_keys, n_expected = (
        hotel_days.groupBy()
        .count()
        .select(
            "count",
            count_distinct(hotel_days, "hotel_id", "wthr_date"),
            count_distinct(hotels, "hotel_id") * count_distinct(days, "wthr_date"),
        )
        .first()
    )
    if not n_rows == n_keys == n_expected:
        raise IncompleteOutputError(
            f"Expected {n_expected} hotel-days, found {n_rows} rows with {n_keys} keys"
        )


def _build_sites(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the hotels with their site, and each site's cells with their ``weight``.

    In a pooled site, each cell is weighted by its record count. For a single-cell hotel,
    duplicates do not affect the mean and only multiply the count by ``n_copies``.
    """
    record_count = F.count("*").alias("n_sent")
    hotel_cells = first_by_key(
        records, ["hotel_id", "cell_id"], ["msg_id", *HOTEL_ATTRIBUTES], record_count
    )
    # Each window partition has one row per cell, however many duplicates the hotel has.
    hotel_window = Window.partitionBy("hotel_id")
    flags = {
        "pooled": F.count("*").over(hotel_window) > 1,
        "is_first": F.col("msg_id") == F.min("msg_id").over(hotel_window),
    }
    site_members = materialize(
        hotel_cells.withColumns(flags).selectExpr(
            "*",
            "if(pooled, hotel_id, cell_id) as site_id",
            "if(pooled, n_sent, 1) as weight",
            "if(pooled, 1, n_sent) as n_copies",
        )
    )
    hotels = site_members.filter("is_first").select(
        *HOTEL_COLUMNS, *_SITE_KEYS, "n_copies"
    )
    return hotels, site_members.select(*_SITE_KEYS, "cell_id", "weight").distinct()
