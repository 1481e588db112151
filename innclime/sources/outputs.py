"""Parquet sinks whose writes are safe to retry.

Writes go to a hidden staging directory and are committed by an atomic rename. Readers never see
partial output, a failed write leaves the existing table intact, and nothing is overwritten.
Each output supports one writer at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innclime.operators.joins import join_null_safe
from innclime.operators.sizes import is_small, estimate_size_in_bytes
from innclime.session import BATCH_BYTES_PER_TASK, task_count, tuned
from innclime.sources.folders import Folder, materialize

# Even small files are costly to open, so spread the writes across all cores.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# Lets a task write to a few partitions concurrently instead of sorting all its rows.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 5}
_BYTES_PER_WRITER = (1 << 20, 64 << 20)
_SEGMENTS_BEFORE_COMPACTION = 6


def save_table(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str] = (),
    gather: bool = False,
) -> DataFrame:
    """Replace the table by writing a new ``version=N`` directory, and read it back.

    ``gather`` first shuffles by the partition columns, which helps when there are many partitions.
    """
    version_folder = folder.next_numbered("version")
    _write_staging(df, folder, partition_by, partition_by if gather else ()).move_to(
        version_folder
    )
    return (
        folder.spark.read.schema(df.schema)
        .parquet(version_folder.path)
        .select(df.columns)
    )


def load_table(folder: Folder) -> DataFrame | None:
    """Read the latest version written by ``save_table``, or return None if there is none."""
    versions = folder.numbers("version")
    if not versions:
        return None
    return folder.spark.read.parquet((folder / f"version={versions[-1]}").path)


def add_partitions(
    df: DataFrame, folder: Folder, partition_by: Sequence[str], gather: bool = True
) -> None:
    """Add each missing partition atomically, leaving existing partitions unchanged.

    Pass ``gather=False`` to skip the shuffle if the input is already partitioned the same way.
    """

    def move_missing_partitions(
        staged: Folder, target: Folder, partition_cols: Sequence[str]
    ) -> None:
        for name in staged.names(f"{partition_cols[0]}="):
            if not (target / name).exists():
                (staged / name).move_to(target / name)
            elif partition_cols[1:]:
                move_missing_partitions(
                    staged / name, target / name, partition_cols[1:]
                )

    staged = _write_staging(df, folder, partition_by, partition_by if gather else ())
    move_missing_partitions(staged, folder, partition_by)


def write_repartitioned(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str],
    rebalance_by: Sequence[str],
) -> None:
    """Append to many partitions, writing one file per small partition and several per large one.

    Rows are shuffled by ``rebalance_by``, which must determine their output partition.
    """
    spark, (min_bytes, max_bytes) = df.sparkSession, _BYTES_PER_WRITER
    target_bytes = min(
        max(estimate_size_in_bytes(df) // task_count(spark), min_bytes), max_bytes
    )
    rebalance_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes}
    with tuned(spark, PARALLEL_WRITE_CONF | rebalance_conf):
        writer = df.hint("rebalance", *rebalance_by).write.partitionBy(*partition_by)
        writer.parquet(folder.path, mode="append")


class Segment(NamedTuple):
    """A log directory holding a single batch or a compacted range of batches."""

    first: int
    last: int
    is_rewritten: bool
    folder: Folder


class BatchLog:
    """An append-only table with one ``batch=N`` directory per write.

    Each batch ID is written at most once, so replays are idempotent. Once committed, a
    ``batch=M-N`` directory supersedes all batches in its range.
    """

    def __init__(self, folder: Folder, schema: str | StructType):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first."""
        active: list[Segment] = []
        for segment in sorted(
            self._listed(), key=lambda s: (s.first, -s.last, not s.is_rewritten)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def superseded(self) -> list[str]:
        """Return the paths of superseded segments kept because an earlier run created them."""
        active_paths = {segment.folder.path for segment in self.segments()}
        return [
            s.folder.path for s in self._listed() if s.folder.path not in active_paths
        ]

    def batches(self) -> list[int]:
        """Return the last batch ID of each segment."""
        return [segment.last for segment in self.segments()]

    def next_batch(self) -> int:
        """Return the batch ID following the last one written."""
        return max(self.batches(), default=-1) + 1

    def batch_folder(self, batch: int) -> Folder:
        """Return the directory that holds a batch until it is compacted."""
        return self.folder / f"batch={batch}"

    def append(
        self, df: DataFrame, batch: int | None = None, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as the given batch (default: the next), unless it already exists."""
        batch = self.next_batch() if batch is None else batch
        if not any(
            segment.first <= batch <= segment.last for segment in self._listed()
        ):
            staged = _write_staging(
                _cast_to_schema(df, self.schema), self.folder, partition_by
            )
            staged.move_to(self.batch_folder(batch))

    def rewrite(
        self,
        segments: Sequence[Segment],
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace consecutive segments with ``df``, then free their storage."""
        staged = _write_staging(_cast_to_schema(df, self.schema), self.folder, ())
        for name, value in (metadata or {}).items():
            staged.remember(name, value)
        staged.move_to(self.folder / f"batch={segments[0].first}-{segments[-1].last}")
        for segment in segments:
            segment.folder.discard()

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        if batches is None:
            return self.read_folders([segment.folder for segment in self.segments()])
        return self.read_folders([self.batch_folder(batch) for batch in batches])

    def read_folders(self, folders: Sequence[Folder]) -> DataFrame:
        """Read the given log directories."""
        spark = self.folder.spark
        if not folders:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )

    def stream(self, bounded: bool = True) -> DataFrame:
        """Stream the log from the first batch. Rows rewritten by compaction are redelivered.

        ``bounded`` rate-limits a backlog across micro-batches, which may split a log batch.
        """
        self.folder.create()
        spark = self.folder.spark
        reader = spark.readStream.schema(self.schema)
        reader.options(recursiveFileLookup=True, ignoreMissingFiles=True)
        if bounded:
            reader.option(
                "maxBytesPerTrigger", BATCH_BYTES_PER_TASK.of(spark) * task_count(spark)
            )
        return reader.parquet(self.folder.path)

    def _listed(self) -> list[Segment]:
        ranges = {
            name: name.partition("=")[2].split("-")
            for name in self.folder.names("batch=")
        }
        return [
            Segment(
                int(bounds[0]), int(bounds[-1]), len(bounds) > 1, self.folder / name
            )
            for name, bounds in ranges.items()
        ]


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch appends only changed rows.

    Reads return the latest row per key, and ``compact`` limits the number of segments. Files are
    sorted by ``cluster_by`` so that merges can skip most data. That column must be determined by
    the key and should have similar values across a batch of changes, such as a date. ``order``
    overrides the sort order and should still keep nearby ``cluster_by`` values together.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        cluster_by: str,
        order: Sequence[Column | str] = (),
    ):
        self.log = BatchLog(folder, schema)
        self._keys = keys
        self._cluster_by = cluster_by
        self._order = order or [cluster_by]

    def next_batch(self) -> int:
        """Return the batch ID following the last one merged, or 0 for a new table."""
        return self.log.next_batch()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, valid until the next ``compact``."""
        return self._newest(self.log.segments())

    def versions(self, since: int) -> DataFrame | None:
        """Return all row versions in segments ending at or after batch ``since``, or None.

        For each key, the row with the highest ``_batch`` is current.
        """
        segments = [segment for segment in self.log.segments() if segment.last >= since]
        return self._numbered(segments) if segments else None

    def upsert(self, changes: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``changes``, which must have unique keys, and return the rows as written.

        A batch that was already written is skipped.
        """
        batch = self.next_batch() if batch is None else batch
        self.log.append(changes.sortWithinPartitions(*self._order), batch)
        return self._newest(
            [s for s in self.log.segments() if s.first == s.last == batch]
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int,
    ) -> DataFrame:
        """Upsert the result of ``merge_fn(existing rows for the changed keys, changes)``."""
        changes = _cast_to_schema(changes, self.log.schema)
        if 0 < self.next_batch() <= batch:
            changes = materialize(changes, self.log.folder.spark)
            cluster_col = F.col(self._cluster_by)
            min_value, max_value = changes.agg(
                F.min(cluster_col), F.max(cluster_col)
            ).first()
            candidates = self.read().filter(
                cluster_col.between(min_value, max_value) | cluster_col.isNull()
            )
            changes = merge_fn(
                join_null_safe(candidates, changes, self._keys, "left_semi"), changes
            )
        return self.upsert(changes, batch)

    def compact(self) -> None:
        """Merge segments once enough have accumulated, dropping superseded rows.

        An older segment is included only if the newer ones total at least half its size, so write
        amplification is logarithmic. The last batch is excluded because it may be replayed.
        """
        eligible = self.log.segments()[:-1]
        if len(eligible) < _SEGMENTS_BEFORE_COMPACTION:
            return
        sizes = [segment.folder.n_bytes() for segment in eligible]
        start = len(eligible) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted = self._newest(eligible[start:]).hint("rebalance", self._cluster_by)
        self.log.rewrite(
            eligible[start:], compacted.sortWithinPartitions(self._cluster_by)
        )

    def _numbered(self, segments: Sequence[Segment]) -> DataFrame:
        segment_dfs = (
            self.log.read_folders([segment.folder]).withColumn(
                "_batch", F.lit(segment.last)
            )
            for segment in segments
        )
        return reduce(DataFrame.union, segment_dfs)

    def _newest(self, segments: Sequence[Segment]) -> DataFrame:
        """Return the latest row per key. The base segment is largest, so it is only anti-joined."""
        base = self.log.read_folders([segment.folder for segment in segments[:1]])
        if not segments[1:]:
            return base
        changes = self._numbered(segments[1:])
        # Aggregate each column separately so that unused columns are pruned before the shuffle.
        latest_values = (
            F.max_by(c, "_batch").alias(c)
            for c in changes.columns
            if c not in self._keys
        )
        latest_changes = (
            changes.groupBy(*self._keys).agg(*latest_values).select(base.columns)
        )
        # Sorted keys compress so well that Spark would otherwise broadcast millions of them.
        hinted_changes = changes if is_small(changes) else changes.hint("merge")
        unchanged = join_null_safe(
            base, hinted_changes.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged.union(latest_changes)


def _write_staging(
    df: DataFrame,
    folder: Folder,
    partition_by: Sequence[str],
    rebalance_by: Sequence[str] = (),
) -> Folder:
    staged = folder.staging()
    if rebalance_by:
        write_repartitioned(df, staged, partition_by, rebalance_by)
    else:
        with tuned(df.sparkSession, UNSORTED_WRITE_CONF if partition_by else {}):
            df.write.parquet(staged.path, partitionBy=list(partition_by) or None)
    return staged


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    casts = (
        f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}" for f in schema
    )
    return df.selectExpr(*casts)
