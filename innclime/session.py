"""Spark session setup and settings that control parallelism and partition sizing.

These settings do not affect results. All can be set with ``--conf`` or ``spark.conf.set``.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class Setting(NamedTuple):
    """An integer Spark configuration entry with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Tables up to this size on disk are broadcast and skip hot key detection.
SMALL_TABLE_BYTES = Setting("spark.innclime.smallBytes", 4 << 20)
# A join key with more rows than this is salted.
ROWS_PER_SALT_BUCKET = Setting("spark.innclime.rowsPerLane", 2_000)
# Minimum chunk size when splitting an ordered group.
ROWS_PER_CHUNK = Setting("spark.innclime.rowsPerPiece", 10_000)
# Nearest-neighbor search refines its grid until no cube holds more points than this.
POINTS_PER_CUBE = Setting("spark.innclime.pointsPerCube", 256)
# Target number of edges per graph contraction task.
LINKS_PER_TASK = Setting("spark.innclime.linksPerTask", 100_000)
# Approximate maximum rows per sort or aggregation task when the row count is known.
ROWS_PER_TASK = Setting("spark.innclime.rowsPerTask", 500_000)
# Approximate maximum input bytes for a task that holds most of its input in memory.
BYTES_PER_TASK = Setting("spark.innclime.bytesPerTask", 16 << 20)
# Approximate maximum bytes per task that a micro-batch reads from an input table.
BATCH_BYTES_PER_TASK = Setting("spark.innclime.batchBytesPerTask", 1 << 30)
# Maximum records per task that a micro-batch reads from a Kafka topic.
BATCH_RECORDS_PER_TASK = Setting("spark.innclime.batchRecordsPerTask", 2_000_000)


def task_count(spark: SparkSession) -> int:
    """Return the task count for wide transformations: shuffle partitions if set, else cores.

    Clusters may scale up, so they use at least Spark's default number of shuffle partitions.
    """
    if partitions := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(partitions)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return ``task_count``, increased if needed to stay within ``ROWS_PER_TASK``."""
    return max(task_count(spark), ceil(n_rows / ROWS_PER_TASK.of(spark)))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def tuned(spark: SparkSession, conf: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily apply Spark settings without overriding any that are already set.

    The settings affect all threads in the session, so only use sizing options safe for any plan.
    """
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("innclime").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Lets a task write accepted and quarantined rows concurrently, without sorting them.
            "spark.sql.maxConcurrentOutputFileWriters": "5",
            # Micro-batches repeat the same plans, so cache their generated code.
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
