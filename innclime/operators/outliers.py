"""Detect outlier readings by their deviation from the exact median per cell and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.operators.cells import CELL_DAY_KEYS, measured
from innclime.operators.joins import lookup_join
from innclime.operators.ordered import running_totals, split_hot_groups
from innclime.sources.folders import materialize

_VALUE_COLUMNS = ("lat", "lng", "avg_tmpr_c")


def find_outliers(
    readings: DataFrame, min_readings: int, tolerance_c: float
) -> DataFrame:
    """Return the readings that deviate from their group's median by more than ``tolerance_c``.

    Groups with fewer than ``min_readings`` are skipped. Only a group whose range exceeds the
    tolerance can contain an outlier, so a cheap first pass finds those and only they are sorted.
    """
    measurements = measured(readings).select(*CELL_DAY_KEYS, *_VALUE_COLUMNS)
    spread = F.max("avg_tmpr_c") - F.min("avg_tmpr_c")
    group_stats = measurements.groupBy(*CELL_DAY_KEYS).agg(
        F.count("*").alias("n"), spread.alias("spread")
    )
    candidate_groups = group_stats.filter(
        (F.col("n") >= min_readings) & (F.col("spread") > tolerance_c)
    )
    candidates = materialize(
        _join_group_stats(measurements, materialize(candidate_groups.drop("spread")))
    )

    deviation = F.col("avg_tmpr_c") - F.col("median_c")
    with_medians = _join_group_stats(
        candidates.drop("n"), materialize(_compute_medians(candidates))
    )
    return with_medians.withColumn("deviation_c", deviation).filter(
        F.abs(deviation) > tolerance_c
    )


def _join_group_stats(readings: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Join group statistics. The salt includes the partition ID to spread exact duplicates too."""
    df = readings.withColumn("_split", F.spark_partition_id())
    return lookup_join(
        df, group_stats, CELL_DAY_KEYS, [*_VALUE_COLUMNS, "_split"], size="n"
    ).drop("_split")


def _compute_medians(readings: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative value counts, without collecting any group."""
    order_by = ["avg_tmpr_c"]
    value_counts = readings.groupBy(*CELL_DAY_KEYS, "n", *order_by).count()
    chunked = split_hot_groups(value_counts, CELL_DAY_KEYS, order_by, like=readings)
    ranked = running_totals(chunked, CELL_DAY_KEYS, order_by, {"at_or_below": "count"})

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("at_or_below") >= rank, F.col("avg_tmpr_c")))

    lower_rank = F.shiftright(F.col("n") + 1, 1)
    upper_rank = F.shiftright("n", 1) + 1
    median = (value_at_rank(lower_rank) + value_at_rank(upper_rank)) / 2
    return ranked.groupBy(*CELL_DAY_KEYS, "n").agg(median.alias("median_c"))
