"""Utilities for directories and scratch tables on the cluster's shared file system."""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from innclime.session import tuned

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Paths committed by this process through Folder.move_to. Folder.discard deletes nothing else.
_created_paths: set[str] = set()


class Folder:
    """A path on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def short_name(self) -> str:
        """Return a short hash of the path for use in table names."""
        return hashlib.sha256(self.path.encode()).hexdigest()[:12]

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._files.mkdirs(self._location)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted names of directory entries that start with ``prefix``."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def numbers(self, label: str) -> list[int]:
        """Return ``N`` for each entry named ``label=N``, in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{label}="))

    def next_numbered(self, label: str) -> "Folder":
        """Return the next ``label=N`` path, with numbering starting at 1."""
        return self / f"{label}={max(self.numbers(label), default=0) + 1}"

    def staging(self) -> "Folder":
        """Return a unique staging path under this directory, hidden from readers."""
        return self / "_staging" / uuid.uuid4().hex

    def move_to(self, target: "Folder") -> None:
        """Atomically rename this path to ``target``, failing if the target exists."""
        self._files.mkdirs(target._location.getParent())
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(
                f"Cannot move {self.path} to {target.path}; is another writer active?"
            )
        _created_paths.add(target.path)

    def discard(self, *subpath: str) -> bool:
        """Delete the directory, or a subpath of it, if this process committed the directory.

        Returns whether the delete was issued. Data from earlier runs or other writers is kept.
        """
        if self.path not in _created_paths:
            return False
        self._files.delete(
            Folder(self.spark, "/".join((self.path, *subpath)))._location, True
        )
        if not subpath:
            _created_paths.remove(self.path)
        return True

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def recall(self, name: str) -> Any:
        """Read a small JSON metadata file, or return None if it does not exist."""
        metadata_file = self / name
        return json.loads(metadata_file.text()) if metadata_file.exists() else None

    def remember(self, name: str, value: Any) -> Any:
        """Write a small JSON metadata value if none exists, and return the stored value."""
        if (existing := self.recall(name)) is not None:
            return existing
        staged = self.staging()
        with closing(self._files.create(staged._location, False)) as stream:
            stream.write(json.dumps(value).encode())
        staged.move_to(self / name)
        return value

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output directory: ``path`` if given, else a unique warehouse subdirectory."""
    return Folder(spark, path) if path else _unique_subfolder(_warehouse_folder(spark))


_scratch_tables: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_tables", default=None
)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the
    table's actual size. Pass ``read_session`` to read the table with a different session.
    """
    return _write_scratch(df, read_session or df.sparkSession, _scratch_tables.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that ``materialize`` created inside the block.

    Yields a function that materializes a DataFrame in the outer scope, so it outlives the block.
    """
    outer_tables = _scratch_tables.get()
    scoped_tables: list[Folder] = []
    token = _scratch_tables.set(scoped_tables)
    try:
        yield lambda df: _write_scratch(df, df.sparkSession, outer_tables)
    finally:
        _scratch_tables.reset(token)
        for scratch in scoped_tables:
            scratch._files.delete(scratch._location, True)


def _write_scratch(
    df: DataFrame, read_session: SparkSession, tracked_tables: list[Folder] | None
) -> DataFrame:
    scratch = _unique_subfolder(_scratch_root(read_session))
    if tracked_tables is not None:
        tracked_tables.append(scratch)
    with tuned(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(scratch.path, compression="zstd")
    return read_session.read.schema(df.schema).parquet(scratch.path)


def _scratch_root(spark: SparkSession) -> Folder:
    """``spark.checkpoint.dir``, or without it a place in the warehouse, which is shared too."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        Folder(spark, checkpoint_dir)
        if checkpoint_dir
        else _warehouse_folder(spark) / "innclime-scratch"
    )


def _warehouse_folder(spark: SparkSession) -> Folder:
    return Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))


def _unique_subfolder(parent: Folder) -> Folder:
    return parent / f"innclime-{uuid.uuid4().hex}"
