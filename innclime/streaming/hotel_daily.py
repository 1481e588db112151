"""Main application: joins three streams to maintain the mean temperature per hotel and date."""

from datetime import timedelta
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.functions.counts import coalesce_zero
from innclime.functions.dates import to_micros
from innclime.functions.keys import composite_key
from innclime.functions.temperature import mean_c, mean_f
from innclime.operators.arrival import join_new_hotel_days
from innclime.operators.cells import CELL_DAY_KEYS, measured
from innclime.operators.decode import (
    EMPTY,
    decode_days,
    decode_hotels,
    decode_readings,
    encode_hotel_days,
    fail_on_unreadable,
    is_rejected,
)
from innclime.operators.sizes import small_tasks
from innclime.operators.window_totals import compute_match_totals
from innclime.schemas import (
    DAY_COLUMNS,
    PARTITION_COLUMNS,
    HOTEL_ATTRIBUTES,
    HOTEL_COLUMNS,
)
from innclime.session import tuned
from innclime.sources.folders import Folder
from innclime.sources.outputs import BatchLog
from innclime.sources.quarantine import QUARANTINE_SCHEMA, rejected_text
from innclime.sources.topics import FolderTopic, Topic
from innclime.streaming.hotel_days import BATCHES_PER_RUN, KEY, HotelDayTable
from innclime.streaming.inbox import InputBatch, Inbox, union_streams
from innclime.streaming.jobs import BatchedJob
from innclime.streaming.partners import JoinInputs, expire_join_state

# Table rows and topic records repeat the hotel attributes, which zstd compresses very well.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


class HotelDailyJob(BatchedJob):
    """Maintains the mean temperature per hotel and date, and publishes each change.

    A hotel-day is published with null temperatures as soon as its hotel and day records join, and
    again whenever readings change its means. Each micro-batch adds the totals of its new matches to
    the stored totals. Sums are order-independent, so no watermark is needed, late rows are never
    dropped, and batch boundaries do not affect the result.

    The input streams use the feed table schemas. ``reset`` starts a new run with empty state from
    the earliest records; the previous run's output stays readable until each key is overwritten.
    ``wall_clock`` bases windows on processing time instead of ``arrived_at``.

    With ``forget_after``, join state is retained only for records at most that far behind the
    latest arrival on any stream; later records miss matches with evicted rows. With
    ``clean_output``, the output, which must be a folder topic, is cleaned as it grows.
    """

    def __init__(
        self,
        folder: Folder,
        hotels: DataFrame,
        days: DataFrame,
        readings: DataFrame,
        *,
        topic: Topic | None = None,
        reset: bool = False,
        wall_clock: bool = False,
        forget_after: timedelta | None = None,
        clean_output: bool = False,
    ):
        if clean_output and not isinstance(topic, FolderTopic | None):
            raise ValueError(
                "Only a folder topic is cleaned by the job; brokers clean their own"
            )
        self._forget_after = forget_after
        self._clean_output = clean_output
        run_numbers = (folder / "state").numbers("run")
        self.run_number = run_numbers[-1] + int(reset) if run_numbers else 1
        state_folder = folder / "state" / f"run={self.run_number}"
        state_folder.create()

        stream = union_streams(hotel=hotels, day=days, weather=readings)
        if "status" in stream.columns:
            kind = F.when(is_rejected(), "rejected").otherwise(F.col("kind"))
            stream = stream.withColumns({"source": F.col("kind"), "kind": kind})
        if wall_clock:
            stream = stream.withColumn("arrived_at", F.current_timestamp())
        super().__init__(state_folder / "checkpoint", stream)

        self.inbox = Inbox(
            state_folder / "inbox", stream.schema, forgets=forget_after is not None
        )
        self.table = HotelDayTable(folder / "table")
        self.topic = topic or FolderTopic(folder / "topic")
        self.quarantine = BatchLog(
            folder / "quarantine", f"source string, {QUARANTINE_SCHEMA}"
        )

    @classmethod
    def from_messages(
        cls,
        folder: Folder,
        hotels: DataFrame,
        days: DataFrame,
        readings: DataFrame,
        *,
        strict: bool = False,
        **options: Any,
    ) -> Self:
        """Create the job from three streams of raw JSON messages.

        Invalid messages are written to ``quarantine``, or fail the job if ``strict`` is set.
        """
        decoded = [decode_hotels(hotels), decode_days(days), decode_readings(readings)]
        if strict:
            decoded = [fail_on_unreadable(stream) for stream in decoded]
        streams = (
            stream.filter(F.col("status") != EMPTY).withColumn(
                "msg_value", rejected_text()
            )
            for stream in decoded
        )
        return cls(folder, *streams, **options)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the batch, merge its changes into the table and publish the changed rows."""
        input_batch = self.inbox.receive(batch_df, batch_id)
        global_batch_id = self.run_number * BATCHES_PER_RUN + batch_id
        if any(span.kind == "rejected" for span in input_batch.spans):
            self.quarantine.append(
                self.inbox.read("rejected", input_batch), global_batch_id
            )

        readings = self.inbox.read("weather", input_batch)
        with small_tasks(readings), tuned(readings.sparkSession, _COMPRESSION_CONF):
            changed = _with_means(self._add(input_batch, global_batch_id))
            self.topic.append(
                encode_hotel_days(changed, headers=["n", "run_number"]), global_batch_id
            )

        self.table.compact()
        if self._clean_output:
            self.topic.clean()
        if self._forget_after is not None and input_batch.spans:
            latest_us = max(span.last_us for span in self.inbox.spans())
            expire_join_state(self.inbox, latest_us - to_micros(self._forget_after))

    def result(self) -> DataFrame:
        """Return the current row for each hotel and date."""
        return _with_means(self.table.read()).drop("run_number")

    def _add(self, input_batch: InputBatch, global_batch_id: int) -> DataFrame:
        """Merge pairs and matches involving a new row into the table; return the changed rows."""
        join_inputs = JoinInputs.of(self.inbox, input_batch)
        hotels = join_inputs.hotels()
        days = join_inputs.days()
        totals = compute_match_totals(
            hotels,
            days,
            join_inputs.readings(measured, "avg_tmpr_f", "avg_tmpr_c"),
            keys=[*CELL_DAY_KEYS, "new_weather"],
            condition="new_hotel or new_day or new_weather",
        )
        changes = join_new_hotel_days(hotels, days).unionByName(
            totals, allowMissingColumns=True
        )
        records = join_inputs.hotels(*HOTEL_ATTRIBUTES), join_inputs.days(
            *PARTITION_COLUMNS
        )
        return self.table.add(changes, *records, global_batch_id)


def _with_means(df: DataFrame) -> DataFrame:
    key = composite_key(*KEY).alias("msg_key")
    metrics = (mean_f(), mean_c(), coalesce_zero("n"))
    return df.select(key, *HOTEL_COLUMNS, *DAY_COLUMNS, *metrics, "run_number")
