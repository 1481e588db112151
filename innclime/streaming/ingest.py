"""Weather stream ingestion jobs: archiving, deduplication and publishing new dates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from innclime.functions.dates import arrival_time_us, to_micros, period_start
from innclime.operators.arrival import WINDOW
from innclime.operators.decode import EMPTY, decode_readings, is_ok
from innclime.operators.joins import apply_bloom_filter
from innclime.schemas import (
    DAY_COLUMNS,
    PARTITION_COLUMNS,
    READING,
    READING_COLUMNS,
    ddl_of,
)
from innclime.sources.archive import (
    PARTITION_NAMES,
    normalize_partition_values,
    from_partition_names,
    to_partition_names,
)
from innclime.sources.days_topic import publish_new_days, read_published_days
from innclime.sources.folders import Folder
from innclime.sources.outputs import BatchLog
from innclime.sources.quarantine import rejected_text
from innclime.sources.topics import FolderTopic, Topic
from innclime.streaming.inbox import Inbox
from innclime.streaming.jobs import BatchedJob, StreamJob
from innclime.streaming.watermarked import ALLOWED_DELAY, WatermarkedJob


class ArchiveSinkJob(StreamJob):
    """Decodes raw weather messages and writes them to ``destination=archive/year=/month=/day=``.

    Invalid messages keep their raw text and use the rejection reason as ``destination``. Archive
    and quarantine share one file sink, so each message is parsed once and committed exactly once.
    """

    _PARTITIONS = ("destination", *PARTITION_NAMES)

    def __init__(self, folder: Folder, messages: DataFrame):
        super().__init__(folder / "checkpoint")
        self._output = folder / "readings"
        decoded = decode_readings(messages).filter(F.col("status") != EMPTY)
        with_partitions = decoded.withColumns(
            {c: F.when(is_ok(), F.col(c)) for c in PARTITION_COLUMNS}
        )
        destination = (
            F.when(is_ok(), "archive").otherwise(F.col("status")).alias("destination")
        )
        output_df = with_partitions.select(
            "msg_id", rejected_text(), destination, *READING_COLUMNS
        )
        self._rows = to_partition_names(normalize_partition_values(output_df))

    def result(self) -> DataFrame:
        """Return the committed archive and quarantine rows."""
        self._output.create()
        reader = self._output.spark.read.schema(self._rows.schema)
        return from_partition_names(reader.parquet(self._output.path))

    def _writer(self) -> DataStreamWriter:
        writer = self._rows.hint("rebalance", *self._PARTITIONS).writeStream.format(
            "parquet"
        )
        return writer.partitionBy(*self._PARTITIONS).option("path", self._output.path)


class UniqueDaysJob(BatchedJob):
    """Publishes each new date in the weather stream to the days topic once.

    Dates are deduplicated against the topic itself, so those published by other jobs are skipped
    too. Each task reduces its readings to distinct days, so a frequent date does not cause skew.
    """

    def __init__(self, folder: Folder, readings: DataFrame, topic: Topic | None = None):
        super().__init__(folder / "checkpoint", readings.select(*DAY_COLUMNS))
        self.topic = topic or FolderTopic(folder / "topic")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish the days in this batch that are not yet in the topic."""
        publish_new_days(self.topic, batch_df)

    def result(self) -> DataFrame:
        """Return all day records in the topic."""
        return read_published_days(self.topic).drop("msg_id")


class ReadingDedupJob(WatermarkedJob):
    """Appends each reading unless a duplicate arrived at most ``dedup_window`` earlier.

    Every occurrence restarts the window, even if it is dropped. Older readings are evicted.
    """

    def __init__(
        self,
        folder: Folder,
        readings: DataFrame,
        dedup_window: timedelta = WINDOW,
        allowed_delay: timedelta = ALLOWED_DELAY,
    ):
        readings = readings.select("msg_id", "arrived_at", *READING_COLUMNS)
        super().__init__(folder, readings, allowed_delay)
        self.inbox = Inbox(folder / "inbox", self._row_schema)
        self._memory_us = to_micros(dedup_window)
        schema = f"msg_id bigint, arrived_at timestamp, {ddl_of(READING)}"
        self._output = BatchLog(folder / "readings", schema)

    def result(self) -> DataFrame:
        """Return the deduplicated readings written so far."""
        return self._output.read()

    def _append(self, arrived_df: DataFrame, due_df: DataFrame, batch_id: int) -> None:
        input_batch = self.inbox.receive(due_df, batch_id)
        if input_batch.spans:
            readings = self.inbox.read(
                "weather", input_batch, input_batch.earliest() - self._memory_us
            )
            self._output.append(self._first_copies(readings), batch_id)
        self.inbox.forget(weather=self._watermark_us(batch_id) - self._memory_us)

    def _first_copies(self, readings: DataFrame) -> DataFrame:
        """Deduplicate new readings using periods the length of the deduplication window.

        Only the first occurrence in a period can be kept, so duplicates are aggregated to one row
        per period before the shuffle and then compared with the adjacent periods. The next period
        matters for a late row whose duplicate has already been emitted.
        """
        window_us = self._memory_us
        arrival_us = arrival_time_us()
        is_new = F.col("is_new")
        processed = readings.filter(~is_new)
        for columns in (DAY_COLUMNS, READING_COLUMNS):
            processed = apply_bloom_filter(processed, readings.filter(is_new), columns)
        value_columns = [
            column for column in READING_COLUMNS if column not in DAY_COLUMNS
        ]
        periods = (
            readings.filter(is_new)
            .union(processed)
            .groupBy(
                *READING_COLUMNS, period_start(arrival_us, window_us).alias("period")
            )
            .agg(
                F.min(F.struct("arrived_at", "msg_id", *value_columns)).alias("first"),
                F.max(arrival_us).alias("last_us"),
                F.min(F.when(~is_new, arrival_us)).alias("handled_us"),
            )
        )
        window_spec = Window.partitionBy(*READING_COLUMNS).orderBy("period")
        first_us = F.unix_micros("first.arrived_at")
        min_gap_us = F.least(
            first_us - F.lag("last_us").over(window_spec),
            F.col("handled_us") - first_us,
            F.lead("handled_us").over(window_spec) - first_us,
        )
        flagged = periods.withColumn(
            "is_copy", F.coalesce(min_gap_us <= window_us, F.lit(False))
        )
        return flagged.filter("not is_copy").select("first.*", *DAY_COLUMNS)
