"""Time series operations on each cell's daily values.

The windows here see one row per cell and valid date, so their size is bounded by the number of
calendar days, regardless of the number of readings or hotels in a cell.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from innclime.operators.cells import CELL_DAY_KEYS


def cell_date_window() -> WindowSpec:
    """Return a per-cell window ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy("cell_id").orderBy(F.unix_date("wthr_date"))


def rolling_mean(means: DataFrame, days: int) -> DataFrame:
    """Add the rolling count and mean over ``days`` calendar days, and the day-over-day change."""
    rolling_window = cell_date_window().rangeBetween(1 - days, 0)
    previous_day = cell_date_window().rangeBetween(-1, -1)
    return means.withColumns(
        {
            "n_recent": F.count("*").over(rolling_window),
            "recent_c": F.avg("avg_tmpr_c").over(rolling_window),
            "change_c": F.col("avg_tmpr_c") - F.max("avg_tmpr_c").over(previous_day),
        }
    )


def with_measured_neighbours(df: DataFrame, value_column: str) -> DataFrame:
    """Add ``before`` and ``after``: the previous and next non-null ``value``, with its ``date``."""
    observation = F.struct(
        F.col("wthr_date").alias("date"), F.col(value_column).alias("value")
    )
    last_non_null = F.last(
        F.when(F.col(value_column).isNotNull(), observation), ignorenulls=True
    )

    # Use an expanding frame in each direction; an unbounded following frame takes quadratic time.
    def find_nearest(sort_order: Column) -> Column:
        window = Window.partitionBy("cell_id").orderBy(sort_order)
        return last_non_null.over(window.rowsBetween(Window.unboundedPreceding, -1))

    return df.withColumns(
        {
            "before": find_nearest(F.asc("wthr_date")),
            "after": find_nearest(F.desc("wthr_date")),
        }
    )


def interpolated_value() -> Column:
    """Interpolate linearly between ``before`` and ``after``; return null if either is missing."""
    fraction = F.datediff("wthr_date", "before.date") / F.datediff(
        "after.date", "before.date"
    )
    return F.col("before.value") + fraction * (
        F.col("after.value") - F.col("before.value")
    )


def fill_by_interpolation(calendar: DataFrame, means: DataFrame) -> DataFrame:
    """Return a value and its ``origin`` for each calendar row, interpolating missing means.

    Means for dates outside the calendar are also used for interpolation.
    """
    cell_days = calendar.withColumn("wanted", F.lit(True)).join(
        means, list(CELL_DAY_KEYS), "full"
    )
    origin = (
        F.when(F.col("avg_tmpr_c").isNotNull(), "measured")
        .when(interpolated_value().isNotNull(), "interpolated")
        .otherwise("none")
    )
    filled_value = F.coalesce("avg_tmpr_c", interpolated_value())
    return (
        with_measured_neighbours(cell_days, "avg_tmpr_c")
        .filter("wanted")
        .select(
            *CELL_DAY_KEYS, filled_value.alias("avg_tmpr_c"), origin.alias("origin")
        )
    )


def find_gaps(calendar: DataFrame, means: DataFrame) -> DataFrame:
    """Return each cell's maximal runs of consecutive calendar rows that have no mean."""
    cell_days = calendar.join(means, list(CELL_DAY_KEYS), "left")
    return (
        cell_days.withColumn("measured_so_far", F.count("n").over(cell_date_window()))
        .filter(F.col("n").isNull())
        .groupBy("cell_id", "measured_so_far")
        .agg(
            F.min("wthr_date").alias("first_date"),
            F.max("wthr_date").alias("last_date"),
            F.count("*").alias("n_days"),
        )
        .drop("measured_so_far")
    )


def fit_linear_trends(means: DataFrame, min_days: int) -> DataFrame:
    """Fit a least-squares line to each cell's daily means and report its RMSE."""
    cell_window = Window.partitionBy("cell_id")
    fitted = means.withColumn(
        "elapsed", F.datediff("wthr_date", F.min("wthr_date").over(cell_window))
    ).withColumns(
        {
            "slope": F.regr_slope("avg_tmpr_c", "elapsed").over(cell_window),
            "start": F.regr_intercept("avg_tmpr_c", "elapsed").over(cell_window),
        }
    )
    residual = F.col("avg_tmpr_c") - F.col("start") - F.col("slope") * F.col("elapsed")
    trends = fitted.groupBy("cell_id").agg(
        F.count("*").alias("n_days"),
        F.min("wthr_date").alias("first_date"),
        F.max("slope").alias("slope_c_per_day"),
        F.max("start").alias("start_tmpr_c"),
        F.sqrt(F.avg(residual * residual)).alias("rmse_c"),
    )
    return trends.filter(F.col("n_days") >= min_days)
