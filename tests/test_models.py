"""Check that the models outperform their baselines on held-out days without data leakage."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from innclime.models import forecast, imputation
from innclime.models.climate import FEATURES, ClimateGroups
from innclime.models.linear import LinearModel
from innclime.plans.learning import (
    cell_temperature_imputation,
    hotel_climate_clusters,
    next_day_forecast,
)
from tests.building import geohash, write_tables
from tests.comparing import assert_same_rows, query, collect_rows


@pytest.fixture(params=["sample_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def mean_absolute_error(result, column):
    return result.selectExpr(f"avg(abs({column} - actual_c))").first()[0]


def collect_predictions(result):
    return {(row.cell, str(row.wthr_date)): row.predicted_c for row in result.collect()}


def write_warmer_archive(data_dir, tmp_path, predicate):
    readings = pq.read_table(Path(data_dir, "weather_archive.parquet")).to_pylist()
    for row in readings:
        if None not in (row["avg_tmpr_c"], row["lat"], row["lng"]) and predicate(row):
            row["avg_tmpr_c"] += 40
    return write_tables(tmp_path, weather_archive=readings)


def test_least_squares_recovers_known_weights(spark, folder):
    features_df = spark.range(5000).selectExpr(
        "sin(id) * 9 as a", "cos(id) * 9 as b", "0D as unused"
    )
    train_df = features_df.selectExpr("*", "2 * a - b / 2 as target")
    model = LinearModel.fit(train_df, ["a", "b", "unused"], "target")
    assert model.weights == pytest.approx({"a": 2, "b": -0.5, "unused": 0}, abs=1e-4)
    model.save(folder)
    assert LinearModel.load(folder) == model


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 2.0, 30.0), (2.0, -1.0, 5.0), (0.5, 4.0, -20.0)],
        [(1.0, 1.0, 3.0), (2.0, 2.0, 7.0), (4.0, 4.0, 11.0)],
        [(1.0, 2.0, 0.0), (3.0, 1.0, 0.0)],
        [(0.0, 0.0, 1.0), (0.0, 0.0, 2.0)],
        [(0.0, 0.0, 2.0)],
        [],
    ],
)
def test_fit_matches_ridge_solution_on_small_or_collinear_data(spark, rows):
    examples = np.reshape(rows, (-1, 3))
    features, target = examples[:, :2], examples[:, 2]
    expected = np.linalg.solve(features.T @ features + np.eye(2), features.T @ target)
    train_df = spark.createDataFrame(pa.table(dict(zip("abc", examples.T))))
    weights = LinearModel.fit(train_df, ["a", "b"], "c").weights
    assert [*weights.values()] == pytest.approx(expected, abs=1e-5)


def test_fit_raises_on_overflow(spark):
    with pytest.raises(ArithmeticError):
        LinearModel.fit(
            spark.range(3).selectExpr("id * 1e200 as a", "1D as b"), ["a"], "b"
        )


def test_imputation_halves_cell_mean_baseline_error(spark, data_dir, folder):
    result = cell_temperature_imputation(spark, data_dir, folder.path)
    holdout_sql = """
        SELECT cell, real_date, c, avg(c) FILTER (NOT hidden) OVER (PARTITION BY cell)
        FROM (SELECT *, (real_date - DATE '1970-01-01' + ascii(cell[4])) % 10 = 0 AS hidden
              FROM cell_days)
        QUALIFY hidden AND count(*) OVER (PARTITION BY cell) >= 30
    """
    assert_same_rows(
        collect_rows(result.drop("predicted_c")), query(data_dir, holdout_sql)
    )
    assert (
        mean_absolute_error(result, "predicted_c")
        <= mean_absolute_error(result, "baseline_c") / 2
    )

    assert (
        tuple(LinearModel.load(folder / "imputation_model").weights)
        == imputation.FEATURES
    )
    estimates_df = spark.read.parquet((folder / "estimates").path)
    missing_days_sql = """
        SELECT cell, real_date, true
        FROM (SELECT cell FROM cell_days GROUP BY ALL HAVING count(*) >= 30)
        CROSS JOIN (SELECT DISTINCT real_date FROM cell_days)
        ANTI JOIN cell_days USING (cell, real_date)
    """
    estimate_flags_df = estimates_df.dropna().select("cell", "wthr_date", "is_estimate")
    assert_same_rows(collect_rows(estimate_flags_df), query(data_dir, missing_days_sql))


def test_imputation_ignores_held_out_temperatures(spark, sample_dir, tmp_path):
    before = collect_predictions(cell_temperature_imputation(spark, sample_dir))
    perturbed_dir = write_warmer_archive(
        sample_dir,
        tmp_path,
        lambda r: (geohash(r["lat"], r["lng"]), r["wthr_date"]) in before,
    )
    assert collect_predictions(
        cell_temperature_imputation(spark, perturbed_dir)
    ) == pytest.approx(before)


def test_forecast_outperforms_persistence_baseline(spark, data_dir, folder):
    result = next_day_forecast(spark, data_dir, folder.path)
    holdout_sql = """
        WITH period AS (SELECT max(real_date) - 13 AS first_day FROM cell_days)
        SELECT cell, today.real_date, today.c, yesterday.c
        FROM cell_days today JOIN cell_days yesterday USING (cell), period
        WHERE yesterday.real_date = today.real_date - 1 AND today.real_date >= first_day
          AND cell IN (SELECT cell FROM cell_days, period WHERE real_date < first_day
                       GROUP BY ALL HAVING count(*) >= 30)
    """
    assert_same_rows(
        collect_rows(result.drop("predicted_c")), query(data_dir, holdout_sql)
    )
    assert mean_absolute_error(result, "predicted_c") < mean_absolute_error(
        result, "previous_c"
    )

    assert (
        tuple(LinearModel.load(folder / "forecast_model").weights) == forecast.FEATURES
    )
    forecasts_df = (
        spark.read.parquet((folder / "forecasts").path)
        .dropna()
        .select("cell", "wthr_date")
    )
    next_day_sql = "SELECT DISTINCT cell, max(real_date) OVER () + 1 FROM cell_days"
    assert_same_rows(collect_rows(forecasts_df), query(data_dir, next_day_sql))


def test_forecast_does_not_leak_target_or_future_days(spark, sample_dir, tmp_path):
    before = collect_predictions(next_day_forecast(spark, sample_dir))
    cutoff_date = str(
        date.fromisoformat(min(day for _, day in before)) + timedelta(days=2)
    )
    perturbed_dir = write_warmer_archive(
        sample_dir, tmp_path, lambda r: str(r["wthr_date"]) >= cutoff_date
    )
    after = collect_predictions(next_day_forecast(spark, perturbed_dir))
    unaffected = [key for key in before if key[1] <= cutoff_date]
    assert [after[key] for key in unaffected] == pytest.approx(
        [before[key] for key in unaffected]
    )
    assert after != pytest.approx(before)


def test_climate_clusters_converge_and_outperform_quantile_bins(
    spark, data_dir, folder
):
    result = hotel_climate_clusters(spark, data_dir, folder.path)
    sql = "SELECT hotel_id, avg(c), min(c), max(c) FROM hotel_means GROUP BY 1 HAVING count() >= 30"
    assert_same_rows(collect_rows(result.drop("cluster")), query(data_dir, sql))

    hotels = result.orderBy("mean_c", "hotel_id").toPandas()
    features = hotels[list(FEATURES)]

    def get_centroid_distances(labels):
        return np.linalg.norm(
            features - features.groupby(labels).transform("mean"), axis=1
        )

    quantile_bins = 5 * hotels.index // len(hotels)
    assert (get_centroid_distances(hotels.cluster) ** 2).sum() <= (
        get_centroid_distances(quantile_bins) ** 2
    ).sum()
    for centroid in features.groupby(hotels.cluster).mean().to_numpy():
        assert all(
            get_centroid_distances(hotels.cluster)
            <= np.linalg.norm(features - centroid, axis=1) + 0.1
        )
    assert set(hotels.cluster) <= set(range(5))

    saved_model = ClimateGroups.load(folder / "climate_centres")
    assert result.where(saved_model.assign() != result.cluster).isEmpty()
