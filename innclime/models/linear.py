"""Ridge regression with a few features, fitted by Spark ML and applied as a column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.sources.folders import Folder
from innclime.sources.outputs import load_table, save_table

# Keeps the weights well defined when features are collinear or the training set is small.
_RIDGE_PENALTY = 1.0
# Rounding removes floating-point noise in the sums, which depends on task order.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and no intercept."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Sequence[str], target: str
    ) -> "LinearModel":
        """Fit the model by solving the normal equations over all training rows.

        Constant features get weight 0, and all weights are 0 if the training set is empty.
        Raises ``ArithmeticError`` if the sum of squared values is not finite.
        """
        squares_sql = " + ".join(f"{name} * {name}" for name in (*features, target))
        n_examples, target_stddev, sum_of_squares = training_df.selectExpr(
            "count(*)",
            f"round(stddev_pop({target}), {_DECIMALS})",
            f"sum({squares_sql})",
        ).first()
        if not n_examples:
            return cls(dict.fromkeys(features, 0.0))
        if not math.isfinite(sum_of_squares):
            raise ArithmeticError(
                f"Cannot fit {target}: the examples hold overflowing values"
            )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        regression = LinearRegression(
            labelCol=target,
            solver="normal",
            fitIntercept=False,
            standardization=False,
            # Spark averages the squared errors and divides the penalty by the target's stddev.
            regParam=_RIDGE_PENALTY * target_stddev / n_examples,
        )
        fitted = regression.fit(
            assembler.transform(training_df.select(*features, target))
        )
        return cls(
            dict(zip(features, fitted.coefficients.toArray().round(_DECIMALS).tolist()))
        )

    @classmethod
    def load(cls, folder: Folder) -> "LinearModel":
        """Load the most recently saved model."""
        weights_df = load_table(folder)
        if weights_df is None:
            raise FileNotFoundError(f"No model in {folder.path}")
        return cls(weights_df.first().asDict())

    def save(self, folder: Folder) -> None:
        """Save the weights as a single-row table."""
        columns = [
            F.lit(weight).alias(feature) for feature, weight in self.weights.items()
        ]
        save_table(folder.spark.range(1, numPartitions=1).select(columns), folder)

    def predict(self, baseline: Column) -> Column:
        """Return ``baseline`` plus the weighted sum of the feature columns."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return F.round(sum(terms, baseline), _DECIMALS)
