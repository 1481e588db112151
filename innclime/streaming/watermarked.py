"""Jobs whose append-only output depends on arrival order.

Appended rows cannot be retracted, so these jobs have to wait for out-of-order readings.
Spark does the buffering: an aggregation in append mode holds each row in the state store until
the watermark of the weather stream passes the row's due time.
"""

import json
import logging
from abc import abstractmethod
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.functions.dates import to_micros
from innclime.operators.arrival import WINDOW
from innclime.sources.folders import Folder, materialize
from innclime.sources.outputs import BatchLog
from innclime.streaming.inbox import union_streams
from innclime.streaming.jobs import BatchedJob

ALLOWED_DELAY = WINDOW

_log = logging.getLogger(__name__)


class WatermarkedJob(BatchedJob):
    """Buffers rows and passes them to ``_append`` once no earlier readings are expected.

    Only the weather stream advances the watermark, so other streams may run arbitrarily far ahead.
    As long as no reading lags the latest by more than ``allowed_delay``, the output is independent
    of batch boundaries. A reading that does is neither dropped nor modified: it is processed
    immediately, after rows that it should have preceded, and is recorded in ``late``.
    """

    def __init__(
        self,
        folder: Folder,
        readings: DataFrame,
        allowed_delay: timedelta,
        **other_streams: DataFrame,
    ):
        self.late = BatchLog(folder / "late", readings.schema)
        self._ends = BatchLog(folder / "ends_of_input", "due_at timestamp")
        # Spark tracks watermarks in milliseconds and treats a row exactly at the watermark as late.
        self._delay_ms = to_micros(allowed_delay) // 1000 + 1

        def union_with_due_at(**streams: DataFrame) -> DataFrame:
            return union_streams(**streams).withColumn(
                "due_at", F.timestamp_micros(self._due_us())
            )

        watermark_source = union_with_due_at(weather=readings).unionByName(
            self._ends.stream(), allowMissingColumns=True
        )
        watermarked = watermark_source.withWatermark(
            "due_at", f"{self._delay_ms} milliseconds"
        )
        if other_streams:
            watermarked = watermarked.unionByName(
                union_with_due_at(**other_streams), allowMissingColumns=True
            )
        # Reference due_at to prevent filter pushdown below the watermark, which must see all readings.
        buffered = watermarked.filter(
            F.when(self._waits(), F.col("due_at")).isNotNull()
        )

        incoming = union_with_due_at(weather=readings, **other_streams)
        self._row_schema = incoming.drop("due_at").schema
        released = self._reduced(buffered).withColumn("is_released", F.lit(True))
        super().__init__(folder / "checkpoint", released.unionByName(incoming, True))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the rows released by the watermark, together with any late rows."""
        batch_df = materialize(batch_df, self._checkpoint.spark)
        incoming = batch_df.filter("is_released is null").drop("is_released")
        late_rows = incoming.filter(
            F.unix_micros("due_at") <= self._watermark_us(batch_id - 1)
        )
        if n_late := (late_readings := late_rows.filter("kind = 'weather'")).count():
            _log.warning(
                "%d readings came too late; see %s", n_late, self.late.folder.path
            )
            self.late.append(late_readings, batch_id)
        overdue = self._reduced(late_rows)
        released = batch_df.filter("is_released").select(overdue.columns)
        self._append(incoming, released.union(overdue), batch_id)

    def finish(self) -> Self:
        """Process the remaining input, then advance the watermark to flush all buffered rows."""
        self.catch_up()
        if not (self._checkpoint / "state").exists():
            return self
        buffered = self._checkpoint.spark.read.format("statestore").load(
            self._checkpoint.path
        )
        end_us = F.max(F.unix_micros("key.due_at")) + (self._delay_ms + 1) * 1000
        self._ends.append(
            buffered.agg(F.timestamp_micros(end_us).alias("due_at")).dropna()
        )
        return self.catch_up()

    @abstractmethod
    def _append(self, incoming: DataFrame, due: DataFrame, batch_id: int) -> None:
        """Write a batch's output, given its incoming rows and the rows that are now due."""

    def _due_us(self) -> Column:
        """Return the time, in microseconds, that the watermark must reach to release a row."""
        return F.unix_micros("arrived_at")

    def _waits(self) -> Column:
        """Return the predicate that selects the rows to buffer."""
        return F.col("kind").isNotNull()

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Aggregate rows by ``due_at`` for buffering. By default, each row is its own group."""
        columns = df.drop("due_at").columns
        row_key = F.concat_ws("/", "kind", "msg_id").alias("identity")
        groups = df.groupBy("due_at", row_key).agg(
            *(F.first(c).alias(c) for c in columns)
        )
        return groups.drop("identity")

    def _watermark_us(self, batch_id: int) -> int:
        """Read a batch's watermark from the checkpoint. The initial value is the Unix epoch."""
        if batch_id < 0:
            return 0
        _, metadata, *_ = (
            (self._checkpoint / "offsets" / str(batch_id)).text().splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"] * 1000
