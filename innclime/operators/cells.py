"""From readings to totals per cell and date.

Nearly every job starts here. Readings are summed inside the scanning tasks, so what is shuffled
is bounded by cells times dates, however many readings there are and however they crowd together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.functions.dates import parse_date
from innclime.functions.geohash import (
    CELL_LENGTH,
    point_to_cell,
    is_valid_coordinate,
    shift_cell,
)
from innclime.functions.temperature import finite_or_null, is_finite, mean_c

CELL_DAY_KEYS = ("cell_id", "wthr_date")

# Counts and sums, from which the means follow. Unlike means, they can be added up.
TOTALS_COLUMNS = ("n", "sum_c", "n_f", "sum_f")
TOTALS_SCHEMA = "n bigint, sum_c double, n_f bigint, sum_f double"


def located(readings: DataFrame, length: int = CELL_LENGTH) -> DataFrame:
    """The readings whose point is on the map, with their ``cell_id``."""
    on_the_map = readings.filter(is_valid_coordinate("lat", "lng"))
    return on_the_map.withColumn("cell_id", point_to_cell("lat", "lng", length))


def measured(readings: DataFrame, length: int = CELL_LENGTH) -> DataFrame:
    """The located readings that count towards a mean: those with a finite °C."""
    return located(readings.filter(is_finite("avg_tmpr_c")), length)


def filter_to_place_cells(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The rows in cells that hold one of the places, without a shuffle of the rows.

    The grid has 2^20 cells, which bounds the broadcast whatever the number of places.
    """
    return rows.join(
        F.broadcast(places.select("cell_id").distinct()), "cell_id", "left_semi"
    )


def with_initial_totals(readings: DataFrame) -> DataFrame:
    """Give each measured reading the ``TOTALS`` of itself alone, for the units that it has."""
    totals = {"n": F.lit(1), "sum_c": F.col("avg_tmpr_c")}
    if "avg_tmpr_f" in readings.columns:
        totals |= {
            "n_f": is_finite("avg_tmpr_f").cast("int"),
            "sum_f": finite_or_null("avg_tmpr_f"),
        }
    return readings.withColumns(totals)


def sum_columns(columns: Sequence[str] = TOTALS_COLUMNS) -> list[Column]:
    """Aggregates that sum the columns under their own names."""
    return [F.expr(f"sum({column}) as {column}") for column in columns]


def cell_day_totals(readings: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """The ``TOTALS`` per cell and date text, in all cells or in those of the given places."""
    counted = measured(readings)
    if places is not None:
        counted = filter_to_place_cells(counted, places)
    return with_initial_totals(counted).groupBy(*CELL_DAY_KEYS).agg(*sum_columns())


def filter_valid_dates(totals: DataFrame) -> DataFrame:
    """The totals whose date text is a real date, with ``wthr_date`` as that date."""
    # Depending on the count keeps the date check above the aggregate, out of the scan.
    date = F.when(F.col("n") > 0, parse_date("wthr_date"))
    return totals.withColumn("wthr_date", date).filter(F.col("wthr_date").isNotNull())


def daily_means(readings: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """``n`` and ``avg_tmpr_c`` per cell and real date."""
    return filter_valid_dates(cell_day_totals(readings, places)).select(
        *CELL_DAY_KEYS, "n", mean_c()
    )


def explode_neighbours(rows: DataFrame, reach: str | int = 1) -> DataFrame:
    """Each row once for every cell within ``reach`` steps of its own, which is included.

    ``near_id`` is that cell and ``steps`` its distance, where a step crosses a side or a corner.
    ``reach`` is a number, or an SQL expression that gives one for each row.
    """
    offsets = F.explode(F.expr(f"sequence(-({reach}), {reach})"))
    return (
        rows.withColumn("_north", offsets)
        .withColumn("_east", offsets)
        .select(
            *rows.columns,
            shift_cell("cell_id", "_north", "_east").alias("near_id"),
            F.expr("greatest(abs(_north), abs(_east)) as steps"),
        )
        .filter("near_id is not null")
    )
