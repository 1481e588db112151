"""Jobs that train models on daily temperatures and evaluate them on held-out days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innclime.functions.geohash import cell_to_geohash
from innclime.models import forecast
from innclime.models.climate import FEATURES, ClimateGroups
from innclime.models.imputation import impute
from innclime.operators.cells import CELL_DAY_KEYS, daily_means
from innclime.operators.hotels import deduplicate_hotels, join_hotels_by_cell
from innclime.operators.joins import cross_join_periods
from innclime.operators.series import fit_linear_trends
from innclime.sources.folders import materialize, output_folder
from innclime.sources.outputs import save_table
from innclime.sources.tables import read_table

# Minimum number of observed days for a cell or hotel to be included in model results.
MIN_DAYS = 30


def cell_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each cell's daily temperatures to estimate the rate of change."""
    trends = fit_linear_trends(
        daily_means(read_table(spark, data_dir, "weather_archive")), min_days=3
    )
    return trends.select(cell_to_geohash("cell_id").alias("cell"), *trends.columns[1:])


def hotel_climate_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, groups: int = 5
) -> DataFrame:
    """Cluster hotels by their daily temperature statistics, and save the centroids."""
    hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"))
    cell_stats = (
        daily_means(read_table(spark, data_dir, "weather_archive"), hotels)
        .groupBy("cell_id")
        .agg(
            F.count("*").alias("n_days"),
            F.avg("avg_tmpr_c").alias("mean_c"),
            F.min("avg_tmpr_c").alias("min_c"),
            F.max("avg_tmpr_c").alias("max_c"),
        )
        .filter(F.col("n_days") >= MIN_DAYS)
    )
    features = materialize(
        join_hotels_by_cell(hotels, cell_stats).select("hotel_id", *FEATURES)
    )
    model = ClimateGroups.fit(features, groups)
    model.save(output_folder(spark, out_dir) / "climate_centres")
    return features.withColumn("cluster", model.assign())


def cell_temperature_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to impute missing daily cell temperatures, and evaluate it on held-out days.

    Every tenth day of each cell is held out, at an offset that differs between neighbouring
    cells. Returns the held-out days with their actual and predicted values. Saves the model and
    the imputed values for days that have no readings.
    """
    means = materialize(daily_means(read_table(spark, data_dir, "weather_archive")))
    eligible_cells = means.groupBy("cell_id").count().filter(F.col("count") >= MIN_DAYS)
    cell_geohashes = eligible_cells.select(
        "cell_id", cell_to_geohash("cell_id").alias("cell")
    )
    spine = cross_join_periods(
        cell_geohashes, means.select("wthr_date").distinct(), ["cell_id"]
    )
    is_holdout = (
        F.unix_date("wthr_date") + F.ascii(F.substring("cell", -1, 1))
    ) % 10 == 0
    cell_days = spine.join(means, list(CELL_DAY_KEYS), "left")
    model, predictions = impute(
        cell_days.withColumn("known_c", F.when(~is_holdout, F.col("avg_tmpr_c")))
    )

    folder = output_folder(spark, out_dir)
    model.save(folder / "imputation_model")
    imputed = predictions.filter(F.col("avg_tmpr_c").isNull()).select(
        "cell",
        "wthr_date",
        F.col("predicted_c").alias("avg_tmpr_c"),
        F.lit(True).alias("is_estimate"),
    )
    save_table(imputed, folder / "estimates")
    return predictions.filter(is_holdout & F.col("avg_tmpr_c").isNotNull()).select(
        "cell",
        "wthr_date",
        F.col("avg_tmpr_c").alias("actual_c"),
        F.col("level_c").alias("baseline_c"),
        "predicted_c",
    )


def next_day_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, test_days: int = 14
) -> DataFrame:
    """Train a next-day cell temperature forecast, and evaluate it on the archive's last days.

    Returns the test days with their actual and predicted values. Saves the model and each cell's
    forecast for the day after the archive ends; a cell with no readings on the last day falls back
    to its most recent ``level_c``.
    """
    means = daily_means(read_table(spark, data_dir, "weather_archive"))
    features = materialize(forecast.build_features(means))
    last_date = F.lit(features.agg(F.max("wthr_date")).first()[0]).cast("date")
    test_start = F.date_sub(last_date, test_days - 1)
    next_date = F.date_add("wthr_date", 1)
    model = forecast.fit(features.filter(next_date < test_start))
    prediction = forecast.predict(model)
    cell = cell_to_geohash("cell_id").alias("cell")

    folder = output_folder(spark, out_dir)
    model.save(folder / "forecast_model")
    forecast_c = F.when(F.col("wthr_date") == last_date, prediction).otherwise(
        F.col("level_c")
    )
    forecasts = features.groupBy("cell_id").agg(
        F.max_by(forecast_c, "wthr_date").alias("predicted_c")
    )
    forecast_date = F.date_add(last_date, 1).alias("wthr_date")
    save_table(
        forecasts.select(cell, forecast_date, "predicted_c"), folder / "forecasts"
    )

    n_history = F.count_if(F.col("wthr_date") < test_start).over(
        Window.partitionBy("cell_id")
    )
    is_test_row = F.col("next_c").isNotNull() & (next_date >= test_start)
    return (
        features.withColumn("n_history", n_history)
        .filter(is_test_row & (F.col("n_history") >= MIN_DAYS))
        .select(
            cell,
            next_date.alias("wthr_date"),
            F.col("next_c").alias("actual_c"),
            F.col("avg_tmpr_c").alias("previous_c"),
            prediction.alias("predicted_c"),
        )
    )
