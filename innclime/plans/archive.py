"""Maintenance jobs for the weather archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.counts import weighted_count
from innclime.functions.geohash import cell_to_geohash
from innclime.functions.temperature import finite_or_null, is_finite, mean_c, mean_f
from innclime.operators.cells import CELL_DAY_KEYS, located, measured
from innclime.operators.joins import lookup_join
from innclime.operators.merges import find_new_rows
from innclime.operators.sizes import small_tasks
from innclime.schemas import PARTITION_COLUMNS, READING_COLUMNS
from innclime.sources.archive import (
    PARTITION_NAMES,
    Archive,
    normalize_partition_values,
)
from innclime.sources.folders import materialize, output_folder
from innclime.sources.loads import build_partition_filter
from innclime.sources.outputs import save_table
from innclime.sources.tables import read_table


def archive_partitioned_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load the archive into a year/month/day partitioned catalog table and summarise each partition.

    The table is created first, then missing rows are written and their partitions registered, so a
    rerun picks up new rows without loading any twice. By default the table is named after its
    directory.
    """
    archive = Archive(output_folder(spark, out_dir) / "archive")
    table = table or f"weather_{archive.folder.short_name()}"
    archive.declare(table)
    archive.land(read_table(spark, data_dir, "weather_archive"))
    return (
        archive.register_folders(table)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("wthr_date").alias("n_dates"),
            F.count(finite_or_null("avg_tmpr_c")).alias("n_measured"),
            F.min(finite_or_null("avg_tmpr_c")).alias("min_tmpr_c"),
            F.max(finite_or_null("avg_tmpr_c")).alias("max_tmpr_c"),
        )
    )


def archive_merge_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert feed readings that are missing from the archive, and return row counts per partition.

    The merge is insert-only and idempotent, and a rerun completes an interrupted merge.
    """
    archive = Archive(output_folder(spark, out_dir) / "archive")
    archive.land(read_table(spark, data_dir, "weather_archive"))
    incoming = normalize_partition_values(
        read_table(spark, data_dir, "weather_feed").select(*READING_COLUMNS)
    )
    new_rows = materialize(
        find_new_rows(incoming, archive.read().filter(build_partition_filter(incoming)))
    )
    archive.insert(new_rows)

    stages = {"n_offered": incoming, "n_inserted": new_rows, "n_after": archive.read()}
    stage_counts = [
        df.groupBy(*PARTITION_COLUMNS).count().withColumn("stage", F.lit(name))
        for name, df in stages.items()
    ]
    return (
        reduce(DataFrame.unionByName, stage_counts)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            *(
                weighted_count("count", F.col("stage") == name).alias(name)
                for name in stages
            )
        )
        .select(*PARTITION_COLUMNS, F.expr("n_after - n_inserted as n_before"), *stages)
    )


def archive_deduplicate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the archive without duplicate rows, which would bias the means.

    ``n_copies`` is the number of times a row occurred, and ``n_versions`` is the number of
    distinct rows for its point and date.
    """
    readings = read_table(spark, data_dir, "weather_archive")
    deduplicated = materialize(
        readings.groupBy(*READING_COLUMNS).agg(F.count("*").alias("n_copies"))
    )
    point_day_keys = ["lat", "lng", "wthr_date"]
    version_counts = deduplicated.groupBy(*point_day_keys).agg(
        F.count("*").alias("n_versions")
    )
    conflicts = materialize(version_counts.filter(F.col("n_versions") > 1))
    with_versions = lookup_join(
        deduplicated,
        conflicts,
        point_day_keys,
        READING_COLUMNS,
        "left",
        size="n_versions",
    )

    # Keep the partition columns in the files too: paths cannot distinguish empty strings from null.
    output = with_versions.fillna({"n_versions": 1}).withColumns(
        {
            name: F.col(column)
            for name, column in zip(PARTITION_NAMES, PARTITION_COLUMNS)
        }
    )
    target = output_folder(spark, out_dir) / "distinct_archive"
    return save_table(output, target, PARTITION_NAMES, gather=True).drop(
        *PARTITION_NAMES
    )


def cell_day_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the archive into a table of daily temperatures per cell, independent of any hotel.

    Temperatures are pre-aggregated per cell on the map side. Only the distinct point count needs a
    shuffle with one row per point and date, and it includes only those key columns.
    """
    readings = read_table(spark, data_dir, "weather_archive")
    points = measured(readings).select("lat", "lng", "wthr_date").distinct()
    combined = readings.withColumn("is_point", F.lit(False)).unionByName(
        points.withColumn("is_point", F.lit(True)), allowMissingColumns=True
    )
    celsius = finite_or_null("avg_tmpr_c")
    fahrenheit = F.when(is_finite("avg_tmpr_c"), finite_or_null("avg_tmpr_f"))
    cell_day_stats = (
        located(combined)
        .groupBy(*CELL_DAY_KEYS)
        .agg(
            F.count_if(~F.col("is_point")).alias("n_rows"),
            F.count_if("is_point").alias("n_points"),
            F.count(celsius).alias("n"),
            F.sum(celsius).alias("sum_c"),
            F.count(fahrenheit).alias("n_f"),
            F.sum(fahrenheit).alias("sum_f"),
            F.min(celsius).alias("min_tmpr_c"),
            F.max(celsius).alias("max_tmpr_c"),
        )
    )
    means = cell_day_stats.select(
        cell_to_geohash("cell_id").alias("cell"),
        "wthr_date",
        "n_rows",
        "n",
        "n_points",
        "min_tmpr_c",
        "max_tmpr_c",
        mean_f(),
        mean_c(),
    )
    with small_tasks(readings):
        return save_table(means, output_folder(spark, out_dir) / "cell_day_means")
