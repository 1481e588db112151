"""Low-cost approximate statistics. Each task builds fixed-size sketches, which are then merged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.counts import weighted_count
from innclime.functions.geohash import cell_to_geohash
from innclime.functions.keys import key_date_text
from innclime.operators.cells import located, measured
from innclime.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_points_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct points and cells per date and overall, to detect incomplete loads."""
    # Adding zero normalises -0.0 to 0.0.
    point_hash = F.xxhash64(F.col("lat") + 0.0, F.col("lng") + 0.0)
    per_date = (
        located(read_table(spark, data_dir, "weather_archive"))
        .groupBy("wthr_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(point_hash, _HLL_BITS).alias("points"),
            F.hll_sketch_agg("cell_id", _HLL_BITS).alias("cells"),
        )
    )
    overall = per_date.agg(
        F.lit("all").alias("scope"),
        weighted_count("n_rows").alias("n_rows"),
        F.hll_union_agg("points").alias("points"),
        F.hll_union_agg("cells").alias("cells"),
    )
    sketches = per_date.withColumn("scope", F.lit("date")).unionByName(overall, True)
    return sketches.select(
        "scope",
        "wthr_date",
        "n_rows",
        _estimate_distinct_count("points", "n_rows").alias("approx_points"),
        _estimate_distinct_count("cells", "n_rows").alias("approx_cells"),
    )


def approx_cell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cell's 5th, 50th and 95th temperature percentiles over the whole archive."""
    probabilities = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
    quantiles = F.percentile_approx(
        "avg_tmpr_c", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        measured(read_table(spark, data_dir, "weather_archive"))
        .groupBy("cell_id")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            cell_to_geohash("cell_id").alias("cell"),
            "n",
            *(
                F.col("quantiles")[i].alias(name)
                for i, name in enumerate(probabilities)
            ),
        )
    )


def approx_hot_cells(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters: cells with at least ``min_percent`` percent of all readings.

    One counter per cell is already bounded in size, so the counts happen to be exact.
    """
    cell_counts = (
        located(read_table(spark, data_dir, "weather_archive"))
        .groupBy("cell_id")
        .count()
    )
    return (
        cell_counts.withColumn("n_total", cell_counts.agg(F.sum("count")).scalar())
        .filter(F.col("count") * 100 >= F.col("n_total") * min_percent)
        .select(
            cell_to_geohash("cell_id").alias("cell"),
            F.col("count").alias("approx_readings"),
            "n_total",
        )
    )


def approx_published_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per date the output topic's distinct keys and the records compaction would remove."""
    messages = read_table(spark, data_dir, "published_messages")
    per_date = (
        messages.filter(F.col("msg_value").isNotNull())
        .groupBy(key_date_text("msg_key").alias("date_text"))
        .agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_agg(F.xxhash64("msg_key"), _HLL_BITS).alias("keys"),
        )
    )
    n_keys = _estimate_distinct_count("keys", "n_records")
    return per_date.select(
        "date_text",
        "n_records",
        n_keys.alias("approx_keys"),
        (F.col("n_records") - n_keys).alias("approx_surplus"),
    )


def _estimate_distinct_count(sketch_col: str, row_count_col: str) -> Column:
    """Return an HLL sketch's estimated distinct count, capped at the row count."""
    return F.least(F.hll_sketch_estimate(sketch_col), row_count_col)
