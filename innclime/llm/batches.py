"""Helpers for applying vectorized functions to Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.llm.arrays import group_offsets, lengths_to_offsets

Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 << 20
# Vectorized code uses dozens of bytes per byte of text. At this size it fits in the CPU cache.
CHUNK_BYTES = 256 << 10
_LOCAL_COMPARE_ROWS = 1 << 17
_ALONE, _FIRST_OF_SEVERAL, _FURTHER = range(3)


def configure_worker_memory(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, and let NumPy reuse memory freed by Arrow.

    User settings take precedence. The changes are not reverted, because the returned plans are
    lazy and may execute at any time.
    """
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts whose start offsets fall in the same ``chunk_bytes`` block."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (slice(*bounds) for bounds in pairwise(group_offsets(starts // chunk_bytes)))


def map_chunks(
    df: DataFrame, func: BatchFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to batches containing roughly ``chunk_bytes`` bytes of ``text``."""
    configure_worker_memory(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(func, _split_batches(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their non-null integer keys.

    Unlike ``applyInArrow``, this incurs call overhead per batch rather than per group. The caller
    must bound the group size.
    """
    configure_worker_memory(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, keys):
            yield from func(batch)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def find_duplicate_key_rows(
    texts: DataFrame, derive_rows: BatchFunction, schema: str
) -> DataFrame:
    """Derive rows with a 64-bit ``key`` from text chunks, and keep those with a duplicate key.

    Uses a single shuffle that hot keys cannot skew. Rows whose key repeats within a batch are
    already known duplicates, so only the first goes to the key's partition and the rest are salted.
    Input partitions are sorted first so that task retries produce the same batches.
    """
    configure_worker_memory(texts.sparkSession)

    def derive_and_flag_duplicates(batches: Batches) -> Batches:
        for batch in coalesce_batches(
            map(derive_rows, _split_batches(batches, CHUNK_BYTES)), _LOCAL_COMPARE_ROWS
        ):
            key_indices = batch["key"].dictionary_encode().indices.to_numpy()
            is_first = np.diff(np.maximum.accumulate(key_indices), prepend=-1) > 0
            duplicate_status = np.where(is_first, _FIRST_OF_SEVERAL, _FURTHER).astype(
                np.int8
            )
            duplicate_status[np.bincount(key_indices)[key_indices] == 1] = _ALONE
            yield batch.append_column("standing", pa.array(duplicate_status))

    def drop_unique_keys(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, ["key"]):
            group_sizes = np.diff(group_offsets(batch["key"].to_numpy()))
            is_duplicate = np.repeat(group_sizes > 1, group_sizes) | (
                batch["standing"].to_numpy() != _ALONE
            )
            yield batch.drop_columns(["standing"]).filter(is_duplicate)

    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    flagged = sorted_texts.mapInArrow(
        derive_and_flag_duplicates, f"{schema}, standing tinyint"
    )
    salt = F.when(F.col("standing") == _FURTHER, F.xxhash64(*flagged.columns))
    repartitioned = flagged.repartition("key", salt).sortWithinPartitions("key")
    return repartitioned.mapInArrow(drop_unique_keys, schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_rows: int) -> Batches:
    """Merge batches to at least ``min_rows`` rows each. The last may be smaller, but not empty."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffer)


def _split_batches(batches: Batches, chunk_bytes: int) -> Batches:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def _align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Rechunk sorted batches so that no group spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(*(combined[key].to_numpy() for key in keys))[
            -2
        ]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
