"""DataFrame size checks. Only ``is_small_when_decoded`` triggers a Spark job."""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.session import (
    BYTES_PER_TASK,
    SHUFFLE_PARTITIONS,
    SMALL_TABLE_BYTES,
    tuned,
)

_TYPICAL_COMPRESSION_RATIO = 16
# Approximate ratio of shuffle size to file size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 2
# The size Spark reports for data that is not backed by files.
_UNKNOWN_BYTES = (1 << 63) - 1
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def file_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's input files."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Estimate size conservatively, as the larger of the input file size and the plan estimate.

    The planner assumes that no filter or aggregate removes a row, and multiplies join input sizes.
    """
    return max(
        file_bytes(rows),
        int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()),
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, and so cannot overload a task."""
    return estimate_size_in_bytes(rows) <= SMALL_TABLE_BYTES.of(rows.sparkSession)


def is_small_when_decoded(rows: DataFrame) -> bool:
    """Return whether a small DataFrame stays small once its strings are decoded.

    Long, repeated strings compress to almost nothing on disk.
    """
    lengths = [
        F.sum(F.octet_length(name)) for name, dtype in rows.dtypes if dtype == "string"
    ]
    n_bytes = sum(filter(None, rows.agg(*lengths).first())) if lengths else 0
    return n_bytes <= _TYPICAL_COMPRESSION_RATIO * SMALL_TABLE_BYTES.of(
        rows.sparkSession
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes, so that larger inputs get more tasks, not larger ones.

    Intended for high-cardinality aggregations (nearly one group per row), whose tasks hold ten
    times the bytes they read. Only jobs that run inside the block are affected. A Parquet row
    group is never split.
    """
    spark = rows.sparkSession
    max_bytes = BYTES_PER_TASK.of(spark)
    n_bytes = file_bytes(rows)
    n_partitions = (
        _SHUFFLE_EXPANSION_FACTOR * n_bytes // max_bytes
        if n_bytes < _UNKNOWN_BYTES
        else 0
    )
    with ExitStack() as stack:
        if n_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS)):
            stack.enter_context(
                tuned(spark, {_INITIAL_PARTITION_NUM_KEY: n_partitions})
            )
        stack.enter_context(
            tuned(spark, dict.fromkeys(_PARTITION_SIZE_KEYS, max_bytes))
        )
        for key in _PARTITION_SIZE_KEYS:
            if _parse_byte_size(original_value := spark.conf.get(key)) > max_bytes:
                stack.callback(spark.conf.set, key, original_value)
                spark.conf.set(key, max_bytes)
        yield


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64MB``, into bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
