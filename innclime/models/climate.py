"""K-means clustering of hotels by the mean, minimum and maximum of their daily temperatures."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.operators.ordered import running_totals, split_hot_groups
from innclime.sources.folders import Folder, materialize
from innclime.sources.outputs import load_table, save_table

FEATURES = ("mean_c", "min_c", "max_c")

# Once no centroid moves more than this, no hotel is closer to another cluster by over twice this.
_CONVERGENCE_TOLERANCE_C = 0.04
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class ClimateGroups:
    """Centroids of the climate clusters, indexed by cluster ID."""

    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, hotels: DataFrame, n_clusters: int) -> "ClimateGroups":
        """Fit k-means to one row of ``hotel_id`` and ``FEATURES`` per hotel.

        Centroids are initialized from quantile bins of the mean temperature. This is deterministic,
        and since no iteration increases the cost, the result is never worse than those bins.
        Hotels in the same cell have identical features, so iterations use one weighted row per cell.
        """
        centroids = list(
            _compute_centroids(_assign_clusters_by_rank(hotels, n_clusters)).values()
        )
        weighted_points = materialize(
            hotels.groupBy(*FEATURES).agg(F.count("*").alias("weight"))
        )
        for _ in range(_MAX_ITERATIONS):
            means = _compute_centroids(
                weighted_points.withColumn("cluster", cls(centroids).assign())
            )
            if all(
                math.dist(centroids[i], mean) <= _CONVERGENCE_TOLERANCE_C
                for i, mean in means.items()
            ):
                return cls(centroids)
            centroids = list(means.values())
        raise ArithmeticError(
            f"The climate groups did not settle in {_MAX_ITERATIONS} steps"
        )

    @classmethod
    def load(cls, folder: Folder) -> "ClimateGroups":
        """Load the most recently saved centroids."""
        stored = load_table(folder)
        if stored is None:
            raise FileNotFoundError(f"No climate groups in {folder.path}")
        return cls(
            [
                centroid
                for _, *centroid in sorted(
                    stored.select("cluster", *FEATURES).collect()
                )
            ]
        )

    def save(self, folder: Folder) -> None:
        """Save one row per cluster, so that new hotels can be assigned later."""
        one_row = folder.spark.range(1, numPartitions=1)
        centroids = one_row.selectExpr(
            f"posexplode({self._as_array()}) as (cluster, centre)"
        )
        coordinates = (
            F.col("centre")[i].alias(name) for i, name in enumerate(FEATURES)
        )
        save_table(centroids.select("cluster", *coordinates), folder)

    def assign(self) -> Column:
        """Return the ID of the cluster whose centroid is nearest to each row's features."""
        sq_dist = " + ".join(
            f"pow(centre[{i}] - {name}, 2)" for i, name in enumerate(FEATURES)
        )
        costs = f"transform({self._as_array()}, (centre, i) -> ({sq_dist} as cost, i as number))"
        return F.expr(f"array_min({costs}).number")

    def _as_array(self) -> str:
        return f"from_json('{json.dumps(self.centres)}', 'array<array<double>>')"


def _assign_clusters_by_rank(hotels: DataFrame, n_clusters: int) -> DataFrame:
    order_cols = ["mean_c", "hotel_id"]
    partitioned = split_hot_groups(
        hotels.withColumn("weight", F.lit(1)), [], order_cols
    )
    ranked = running_totals(partitioned, [], order_cols, {"rank": "weight"})
    quantile_bin = F.expr(f"(rank - 1) * {n_clusters} div {max(hotels.count(), 1)}")
    return ranked.withColumn("cluster", quantile_bin)


def _compute_centroids(df: DataFrame) -> dict[int, list[float]]:
    """Return the weighted mean of each non-empty cluster, ordered by cluster ID."""
    means = (F.expr(f"sum({name} * weight) / sum(weight)") for name in FEATURES)
    clusters = df.groupBy("cluster").agg(*means).collect()
    return {cluster: mean for cluster, *mean in sorted(clusters)}
