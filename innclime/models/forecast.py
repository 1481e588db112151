"""One-day-ahead temperature forecasting per cell.

A day's *anomaly* is its deviation from the cell's trailing mean over recent weeks. Anomalies decay
within days, and neighbouring cells help distinguish real weather from a faulty reading. A linear
model uses these features to predict tomorrow's deviation from today's trailing mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.models.linear import LinearModel
from innclime.operators.cells import CELL_DAY_KEYS, filter_to_place_cells
from innclime.operators.neighbours import (
    repartition_by_date_and_tile,
    replicate_to_neighbours,
)
from innclime.operators.series import cell_date_window
from innclime.sources.folders import materialize

FEATURES = ("anomaly", "nearby_anomaly", "earlier_anomaly", "drift")

_NEIGHBOUR_RADIUS = 2
_LEVEL_DAYS = 28
_SEASON_DAYS = 90


def build_features(means: DataFrame) -> DataFrame:
    """Add the features available as of each day, and ``next_c``, the next day's mean."""

    def rolling_mean(start: int, end: int) -> Column:
        return F.avg("avg_tmpr_c").over(cell_date_window().rangeBetween(start, end))

    baseline = rolling_mean(1 - _LEVEL_DAYS, 0)
    cell_features = materialize(
        means.withColumns(
            {
                "level_c": baseline,
                "anomaly": F.col("avg_tmpr_c") - baseline,
                "earlier_anomaly": rolling_mean(-2, -1) - baseline,
                "drift": baseline - rolling_mean(1 - _SEASON_DAYS, 0),
                "next_c": rolling_mean(1, 1),
            }
        )
    )
    neighbours = filter_to_place_cells(
        replicate_to_neighbours(
            repartition_by_date_and_tile(cell_features), _NEIGHBOUR_RADIUS
        ),
        cell_features,
    )
    nearby_features = neighbours.groupBy(*CELL_DAY_KEYS).agg(
        _trimmed_mean("anomaly").alias("nearby_anomaly")
    )
    return cell_features.join(
        nearby_features.hint("merge"), list(CELL_DAY_KEYS)
    ).fillna(0.0, FEATURES)


def fit(features_df: DataFrame) -> LinearModel:
    """Fit the model on the rows whose next-day mean is known."""
    training_df = features_df.withColumn("target", F.col("next_c") - F.col("level_c"))
    return LinearModel.fit(training_df.dropna(subset="target"), FEATURES, "target")


def predict(model: LinearModel) -> Column:
    """Return the next-day forecast as an expression over the feature columns."""
    return model.predict(F.col("level_c"))


def _trimmed_mean(column: str) -> Column:
    """Return the mean, excluding the minimum and maximum if there are more than two values."""
    trimmed_sum = F.sum(column) - F.min(column) - F.max(column)
    return F.when(F.count(column) > 2, trimmed_sum / (F.count(column) - 2)).otherwise(
        F.avg(column)
    )
