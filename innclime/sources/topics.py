"""Topics: logs of keyed JSON records, backed by Kafka or Parquet files.

Both backends are read with ``RECORD_SCHEMA``. Producers supply ``msg_value`` and, optionally,
``msg_key``, ``msg_partition`` and ``msg_headers``. The topic assigns the offset and
arrival time.
"""

from collections.abc import Mapping
from datetime import timedelta
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.dates import arrival_time_us, to_micros
from innclime.operators.records import latest_by_key
from innclime.session import BATCH_RECORDS_PER_TASK, task_count
from innclime.sources.folders import Folder
from innclime.sources.outputs import BatchLog

_OPTIONAL_TYPES = {
    "msg_partition": "int",
    "msg_key": "string",
    "msg_headers": "map<string,string>",
}
RECORD_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, msg_partition int, msg_key string, msg_value string, "
    "msg_headers map<string,string>"
)

# How long a compacted topic retains tombstones for deleted keys.
TOMBSTONE_RETENTION = timedelta(seconds=70)

_MAX_KAFKA_PARTITIONS = 1 << 16


class Topic(Protocol):
    """The interface that jobs use to read and write a topic."""

    def append(self, records: DataFrame, batch: int | None = None) -> None:
        """Append records. Backends with idempotent writes use ``batch`` to skip replays."""

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""


class FolderTopic:
    """A topic backed by Parquet files. Each batch ID is appended exactly once."""

    def __init__(self, folder: Folder):
        self.log = BatchLog(folder, RECORD_SCHEMA)

    def append(self, records: DataFrame, batch: int | None = None) -> None:
        """Append records at offsets above all earlier ones. Offsets may have gaps."""
        generated_columns = {
            "msg_id": F.monotonically_increasing_id() + self._next_position(),
            "arrived_at": F.current_timestamp(),
        }
        self.mirror(records.withColumns(generated_columns), batch)

    def mirror(self, records: DataFrame, batch: int | None = None) -> None:
        """Append records from another topic, preserving their offsets and arrival times."""
        self.log.append(_with_optional_columns(records), batch)

    def clean(
        self,
        tombstone_retention: timedelta = TOMBSTONE_RETENTION,
        dirty_share: float = 0.5,
    ) -> None:
        """Compact to the latest record per key once ``dirty_share`` of the bytes are uncompacted.

        A record with a null value is a tombstone. It is dropped when the latest arrival across all
        keys is more than ``tombstone_retention`` after its own.
        """
        segments = self.log.segments()
        sizes = [segment.folder.n_bytes() for segment in segments]
        dirty_bytes = sum(
            size for size, segment in zip(sizes, segments) if not segment.is_rewritten
        )
        if not dirty_bytes or dirty_bytes < dirty_share * sum(sizes):
            return
        # Persist the maximum offset and arrival time, since compaction may drop those records.
        records = self.read()
        max_values = records.agg(F.max("msg_id"), F.max(arrival_time_us())).first()
        high_watermarks = {
            name: max({value, segments[0].folder.recall(name)} - {None}, default=None)
            for name, value in zip(("_last_position", "_latest_us"), max_values)
        }
        latest_records = latest_by_key(
            records, ["msg_key"], records.drop("msg_key").columns
        )
        is_recent = F.lit(
            high_watermarks["_latest_us"]
        ) - arrival_time_us() <= to_micros(tombstone_retention)
        self.log.rewrite(
            segments,
            latest_records.filter(F.col("msg_value").isNotNull() | is_recent),
            high_watermarks,
        )

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return self.log.read()

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""
        return self.log.stream()

    def _next_position(self) -> int:
        for segment in reversed(self.log.segments()):
            if (last_offset := segment.folder.recall("_last_position")) is None:
                last_offset = (
                    self.log.read_folders([segment.folder])
                    .agg(F.max("msg_id"))
                    .first()[0]
                )
            if last_offset is not None:
                return last_offset + 1
        return 0


class KafkaTopic:
    """A Kafka topic accessed through Spark's ``spark-sql-kafka`` connector.

    Delivery is at-least-once. A replayed batch carries the same keys and values, so consumers
    that keep the latest record per key are not affected.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        connection_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self.write_options = {"topic": name, **connection_options}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(
                BATCH_RECORDS_PER_TASK.of(spark) * task_count(spark)
            ),
            **connection_options,
        }

    def append(self, records: DataFrame, batch: int | None = None) -> None:
        """Publish records to Kafka."""
        to_kafka_rows(records).write.format("kafka").options(
            **self.write_options
        ).save()

    def read(self) -> DataFrame:
        """Read all records retained by the brokers."""
        reader = self._spark.read.format("kafka")
        return from_kafka_rows(reader.options(**self.read_options).load())

    def stream(self) -> DataFrame:
        """Stream records from the earliest offset."""
        reader = self._spark.readStream.format("kafka")
        return from_kafka_rows(reader.options(**self.read_options).load())


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a ``KafkaTopic`` for ``kafka://host:port/name``, or a ``FolderTopic`` for other paths.

    Separate bootstrap servers with commas, and pass connector options as ``?name=value&...``.
    """
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(Folder(spark, address))
    name = url.path.removeprefix("/")
    if not url.netloc or not name:
        raise ValueError("Expected an address like kafka://host:port/topic")
    return KafkaTopic(spark, url.netloc, name, dict(parse_qsl(url.query)))


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to records. ``msg_id`` is unique and increases within each partition."""
    header_names = F.array_distinct("headers.key")
    last_values = F.transform(
        header_names,
        lambda name: F.element_at(
            F.filter("headers", lambda h: h.key == name), -1
        ).value,
    )
    return df.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias("msg_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("partition").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.map_from_arrays(header_names, last_values.cast("array<string>")).alias(
            "msg_headers"
        ),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema."""
    headers = F.map_entries("msg_headers").cast(
        "array<struct<key:string,value:binary>>"
    )
    return _with_optional_columns(records).select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.col("msg_partition").alias("partition"),
        headers.alias("headers"),
    )


def _with_optional_columns(records: DataFrame) -> DataFrame:
    missing = [name for name in _OPTIONAL_TYPES if name not in records.columns]
    return records.withColumns(
        {name: F.lit(None).cast(_OPTIONAL_TYPES[name]) for name in missing}
    )
