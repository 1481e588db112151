"""Idempotent incremental loads that preserve duplicate readings present in the source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.schemas import PARTITION_COLUMNS
from innclime.sources.folders import Folder, materialize, scratch_scope
from innclime.sources.outputs import load_table, save_table


def append_missing_rows(
    source: DataFrame,
    target: DataFrame,
    append_fn: Callable[[DataFrame], None],
    checksum_folder: Folder,
) -> None:
    """Call ``append_fn`` with the source rows missing from the target, including duplicates.

    Only partitions whose row count or checksum differs from the last load's (stored in
    ``checksum_folder``) are compared. This handles new or rewritten files and interrupted loads.
    """
    with scratch_scope():
        current = materialize(_partition_checksums(source))
        previous = load_table(checksum_folder)
        is_changed = build_partition_filter(
            current.exceptAll(
                _partition_checksums(target) if previous is None else previous
            )
        )
        missing = materialize(
            source.filter(is_changed).exceptAll(target.filter(is_changed))
        )
        if not missing.isEmpty():
            append_fn(missing)
        save_table(current, checksum_folder)


def build_partition_filter(df: DataFrame) -> Column:
    """Build a predicate that prunes a scan to the day partitions present in ``df``.

    Collects one hash per partition, which takes less memory than Spark's own partition listing.
    """
    partition_hash = F.xxhash64(*PARTITION_COLUMNS)
    return partition_hash.isin(
        [value for (value,) in df.select(partition_hash).distinct().collect()]
    )


def _partition_checksums(df: DataFrame) -> DataFrame:
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)")).alias(
        "checksum"
    )
    return df.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("n_rows"), checksum)
