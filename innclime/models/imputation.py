"""Temperature imputation for days on which a cell has no readings.

A day's *anomaly* is its deviation from the cell's mean. It correlates with the anomalies of
adjacent days and, more strongly, with those of nearby cells on the same day. A linear model is
trained on the observed days, with each day's own value left out of its features.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innclime.models.linear import LinearModel
from innclime.operators.cells import CELL_DAY_KEYS, filter_to_place_cells
from innclime.operators.neighbours import (
    repartition_by_date_and_tile,
    replicate_to_neighbours,
)
from innclime.operators.series import interpolated_value, with_measured_neighbours
from innclime.sources.folders import materialize

FEATURES = ("expected_alone", "expected", "nearby_anomaly", "nearby_expected")

_NEIGHBOUR_RADIUS = 2
# A cell's mean is more reliable with more readings, up to about this many.
_FULL_WEIGHT_READINGS = 10


def impute(cell_days: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Fit the model and add ``level_c`` and ``predicted_c`` to every row.

    ``cell_days`` has one row per cell and date, where ``known_c`` is the mean of ``n`` readings.
    ``known_c`` is null on the days to impute, and no other values from those days are used.
    """
    features_df = materialize(_build_features(cell_days))
    model = LinearModel.fit(features_df.dropna(subset="known_c"), FEATURES, "anomaly")
    global_mean = features_df.agg(F.avg("known_c")).scalar()
    predicted = model.predict(F.coalesce("level_c", global_mean, F.lit(0.0)))
    return model, features_df.select(
        *cell_days.columns, "level_c", predicted.alias("predicted_c")
    )


def _build_features(cell_days: DataFrame) -> DataFrame:
    baseline = F.avg("known_c").over(Window.partitionBy("cell_id"))
    anomalies = cell_days.withColumn("level_c", baseline).withColumn(
        "anomaly", F.col("known_c") - F.col("level_c")
    )
    interpolated_anomaly = F.coalesce(
        interpolated_value(), "before.value", "after.value", F.lit(0.0)
    )
    cell_features = materialize(
        with_measured_neighbours(anomalies, "anomaly").select(
            *anomalies.columns, interpolated_anomaly.alias("expected")
        )
    )

    weight = F.least("n", F.lit(_FULL_WEIGHT_READINGS))
    observed = repartition_by_date_and_tile(cell_features.dropna(subset="known_c"))
    neighbours = replicate_to_neighbours(observed, _NEIGHBOUR_RADIUS).filter(
        F.col("steps") > 0
    )
    nearby_features = (
        filter_to_place_cells(neighbours, cell_features)
        .groupBy(*CELL_DAY_KEYS)
        .agg(
            (F.sum(weight * F.col("anomaly")) / F.sum(weight)).alias("nearby_anomaly"),
            (F.sum(weight * F.col("expected")) / F.sum(weight)).alias(
                "nearby_expected"
            ),
        )
    )
    fallback = F.when(F.col("nearby_anomaly").isNull(), F.col("expected"))
    features_df = cell_features.join(
        nearby_features, list(CELL_DAY_KEYS), "left"
    ).withColumn("expected_alone", fallback)
    return features_df.fillna(0.0, FEATURES)
