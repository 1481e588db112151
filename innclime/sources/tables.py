"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from innclime.operators.sizes import file_bytes
from innclime.schemas import TABLE_SCHEMAS
from innclime.session import BATCH_BYTES_PER_TASK, task_count
from innclime.sources.archive import PARTITION_NAMES, Archive
from innclime.sources.folders import Folder

_MIN_REPARTITION_BYTES = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its fixed schema. The archive may be partitioned by year/month/day."""
    location = Folder(spark, data_dir) / f"{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(location.path)
    if name == "weather_archive" and set(PARTITION_NAMES) <= set(df.columns):
        return Archive(location).read()
    return df


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning across cores if needed for CPU-bound work like JSON parsing."""
    df = read_table(spark, data_dir, name)
    return _repartition_if_needed(df, df)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing files, followed by any added later.

    A large backlog is split into micro-batches, so that a failure reprocesses only one of them.
    """
    data_folder = Folder(spark, data_dir)
    if not (data_folder / f"{name}.parquet").exists():
        raise FileNotFoundError(f"No table {name} in {data_dir}")
    batch_bytes = BATCH_BYTES_PER_TASK.of(spark) * task_count(spark)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source accepts a single file only through a glob.
    return reader.parquet(f"{data_folder.path}/{{{name}.parquet}}")


def stream_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Stream a table, repartitioning across cores if needed."""
    return _repartition_if_needed(
        stream_table(spark, data_dir, name), read_table(spark, data_dir, name)
    )


def _repartition_if_needed(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition ``df`` unless ``source`` is tiny or its splits occupy over half of the cores."""
    cores = source.sparkSession.sparkContext.defaultParallelism
    if (
        file_bytes(source) < _MIN_REPARTITION_BYTES
        or 2 * source.rdd.getNumPartitions() > cores
    ):
        return df
    partition_keys = ["msg_id"] if "msg_id" in df.columns else []
    return df.repartition(cores, *partition_keys)
