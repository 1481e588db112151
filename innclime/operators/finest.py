"""Lookup of the highest-precision geohash cell with readings for each place and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.functions.geohash import cell_to_geohash, parent_cell
from innclime.functions.temperature import mean_c
from innclime.operators.cells import (
    CELL_DAY_KEYS,
    sum_columns,
    with_initial_totals,
    measured,
    filter_valid_dates,
)
from innclime.operators.joins import flag_bloom_matches
from innclime.sources.folders import materialize

# Geohash lengths, in fallback order.
FINE, MEDIUM, COARSE = 5, 4, 3

_TOTALS_COLUMNS = ("n", "sum_c")


def finest_means(
    places: DataFrame, calendar: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each calendar row's finest ``cell`` with readings, and its ``n`` and ``avg_tmpr_c``.

    ``cell_id`` must have ``FINE`` precision in both ``places`` and ``calendar``.
    """
    totals = materialize(_aggregate_nearby_totals(places, readings))
    parents = {
        FINE: F.col("fine_id"),
        MEDIUM: F.col("medium_id"),
        COARSE: parent_cell("medium_id", MEDIUM, COARSE),
    }
    for length, parent in parents.items():
        parent_totals = totals.groupBy(parent.alias("parent"), "wthr_date").agg(
            *sum_columns(_TOTALS_COLUMNS)
        )
        cell_stats = F.struct(
            cell_to_geohash("parent", length).alias("cell"), "n", mean_c()
        )
        calendar = calendar.withColumn(
            "parent", parent_cell("cell_id", FINE, length)
        ).join(
            parent_totals.select(
                "parent", "wthr_date", cell_stats.alias(f"found_{length}")
            ),
            ["parent", "wthr_date"],
            "left",
        )
    finest_match = F.coalesce(*(f"found_{length}" for length in parents))
    return calendar.withColumn("best", finest_match).select(*CELL_DAY_KEYS, "best.*")


def _aggregate_nearby_totals(places: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the readings in a single pass, keeping only the precision that the places need.

    Readings outside the places' coarse cells are dropped, and fine cells without a place are
    rolled up into their medium cell. There are at most 2^15 coarse cells to broadcast.
    """
    coarse_cell = parent_cell("cell_id", FINE, COARSE)
    place_cells = F.broadcast(places.select(coarse_cell.alias("area")).distinct())
    nearby_readings = with_initial_totals(measured(readings, FINE)).join(
        place_cells, coarse_cell == F.col("area"), "left_semi"
    )
    grouped = flag_bloom_matches(
        nearby_readings, places, ["cell_id"], "has_place"
    ).groupBy(
        parent_cell("cell_id", FINE, MEDIUM).alias("medium_id"),
        F.when(F.col("has_place"), F.col("cell_id")).alias("fine_id"),
        "wthr_date",
    )
    return filter_valid_dates(grouped.agg(*sum_columns(_TOTALS_COLUMNS)))
