"""The weather archive, stored as Parquet partitioned by ``year=/month=/day=``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.schemas import PARTITION_COLUMNS, READING, READING_COLUMNS
from innclime.sources.folders import Folder
from innclime.sources.loads import append_missing_rows
from innclime.sources.outputs import add_partitions, write_repartitioned

PARTITION_NAMES = ("year", "month", "day")

_STORED_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in READING)


def normalize_partition_values(readings: DataFrame) -> DataFrame:
    """Replace empty partition values with null, matching how Spark reads them back."""
    return readings.withColumns(
        {c: F.when(F.col(c) != "", F.col(c)) for c in PARTITION_COLUMNS}
    )


def to_partition_names(readings: DataFrame) -> DataFrame:
    """Rename the partition columns to the names used in partition directories."""
    return readings.withColumnsRenamed(dict(zip(PARTITION_COLUMNS, PARTITION_NAMES)))


def from_partition_names(stored: DataFrame) -> DataFrame:
    """Restore the column names changed by ``to_partition_names``."""
    return stored.withColumnsRenamed(dict(zip(PARTITION_NAMES, PARTITION_COLUMNS)))


class Archive:
    """Readings partitioned by date. Partition values are strings, so ``01`` and ``1`` differ."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def land(self, readings: DataFrame) -> None:
        """Idempotently load the readings that are missing from the archive."""
        normalized = normalize_partition_values(readings.select(*READING_COLUMNS))
        if self.folder.names(f"{PARTITION_NAMES[0]}="):
            append_missing_rows(
                normalized, self.read(), self.insert, self.folder / "_landed"
            )
        else:
            needs_shuffle = any(
                f"/{PARTITION_NAMES[-1]}=" not in path for path in readings.inputFiles()
            )
            add_partitions(
                to_partition_names(normalized),
                self.folder,
                PARTITION_NAMES,
                gather=needs_shuffle,
            )

    def insert(self, readings: DataFrame) -> None:
        """Append readings, with any extra columns, as new files. Other partitions are unchanged."""
        write_repartitioned(
            to_partition_names(normalize_partition_values(readings)),
            self.folder,
            PARTITION_NAMES,
            PARTITION_NAMES,
        )

    def message_ids(self) -> DataFrame:
        """Return ``msg_id`` and the partition columns for readings inserted with a message ID."""
        self.folder.create()
        reader = self.folder.spark.read.schema(f"msg_id bigint, {_STORED_SCHEMA}")
        stored = from_partition_names(reader.parquet(self.folder.path))
        return stored.filter("msg_id is not null").select("msg_id", *PARTITION_COLUMNS)

    def read(self) -> DataFrame:
        """Read a snapshot of the archive. Filters on partition columns enable partition pruning."""
        stored = self.folder.spark.read.schema(_STORED_SCHEMA).parquet(self.folder.path)
        return from_partition_names(stored)

    def declare(self, table_name: str) -> None:
        """Create an external catalog table over the archive if it does not exist."""
        self.folder.create()
        location = (
            self.folder.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
        )
        self.folder.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({_STORED_SCHEMA}) USING parquet "
            f"PARTITIONED BY ({', '.join(PARTITION_NAMES)}) LOCATION '{location}'",
            args={"table": table_name},
        )

    def register_folders(self, table_name: str) -> DataFrame:
        """Register new partitions in the catalog and return the table's readings."""
        self.folder.spark.catalog.recoverPartitions(table_name)
        return from_partition_names(self.folder.spark.table(table_name))
