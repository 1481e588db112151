"""Impute missing cell temperatures from neighbouring cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.operators.cells import (
    CELL_DAY_KEYS,
    explode_neighbours,
    filter_to_place_cells,
)
from innclime.session import task_count

_TILE_BITS = 14


def find_nearby_cells(places: DataFrame, reach: int) -> DataFrame:
    """Return the cells within ``reach`` of any place's cell, with the ``steps`` to the nearest."""
    neighbours = explode_neighbours(places.select("cell_id").distinct(), reach)
    return neighbours.groupBy(F.col("near_id").alias("cell_id")).agg(
        F.min("steps").alias("steps")
    )


def repartition_by_date_and_tile(cell_days: DataFrame) -> DataFrame:
    """Repartition cells across all tasks by date and grid tile, before they are replicated.

    Most neighbours share a tile, so their contributions are pre-aggregated before the next shuffle.
    """
    tile = F.shiftright("cell_id", _TILE_BITS)
    return cell_days.repartition(task_count(cell_days.sparkSession), "wthr_date", tile)


def replicate_to_neighbours(df: DataFrame, reach: str | int = 1) -> DataFrame:
    """Replicate each row to every ``cell_id`` within ``reach``, with the distance in ``steps``."""
    return (
        explode_neighbours(df, reach)
        .drop("cell_id")
        .withColumnRenamed("near_id", "cell_id")
    )


def totals_with_neighbour_fallback(totals: DataFrame, places: DataFrame) -> DataFrame:
    """Return daily totals for each place's cell, falling back to its neighbours' totals."""
    is_own_cell = F.col("steps") == 0

    def sum_with_fallback(column: str) -> Column:
        return F.coalesce(
            F.sum(F.when(is_own_cell, F.col(column))), F.sum(column)
        ).alias(column)

    origin = (
        F.when(F.bool_or(is_own_cell), "own").otherwise("neighbours").alias("origin")
    )
    replicated = filter_to_place_cells(
        replicate_to_neighbours(repartition_by_date_and_tile(totals)), places
    )
    return replicated.groupBy(*CELL_DAY_KEYS).agg(
        origin, sum_with_fallback("n"), sum_with_fallback("sum_c")
    )


def fill_from_neighbours(
    means: DataFrame, reachable: DataFrame, max_hops: int
) -> DataFrame:
    """Fill empty cells hop by hop with the unweighted mean of their filled neighbours.

    ``reachable`` is the output of ``find_nearby_cells`` for the target cells. After each hop, cells
    that can no longer affect a target cell are pruned. Only the most recently filled cells need to
    propagate their value, since all neighbours of the others are already filled.
    """

    def filter_reachable(df: DataFrame, hop: int) -> DataFrame:
        return filter_to_place_cells(
            df, reachable.filter(F.col("steps") <= max_hops - hop)
        )

    filled = repartition_by_date_and_tile(filter_reachable(means, 0)).withColumn(
        "hops", F.lit(0)
    )
    existing_value = F.max(F.when(F.col("steps") == 0, F.col("avg_tmpr_c")))
    for hop in range(1, max_hops + 1):
        replicated = replicate_to_neighbours(
            filled, reach=f"if(hops = {hop - 1}, 1, 0)"
        )
        filled = (
            filter_reachable(replicated, hop)
            .groupBy(*CELL_DAY_KEYS)
            .agg(
                F.min(F.col("hops") + F.col("steps")).alias("hops"),
                F.coalesce(existing_value, F.avg("avg_tmpr_c")).alias("avg_tmpr_c"),
            )
        )
    return filled
