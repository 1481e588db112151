"""Base classes for streaming jobs: query lifecycle, triggers and checkpoint recovery."""

from abc import ABC, abstractmethod
from datetime import timedelta
from threading import Event, Lock, Timer
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from innclime.session import SHUFFLE_PARTITIONS, task_count, tuned
from innclime.sources.folders import Folder, materialize, scratch_scope
from innclime.sources.outputs import PARALLEL_WRITE_CONF

PUBLISH_INTERVAL = timedelta(seconds=400)

_POLL_SECONDS = 0.2
# Keep state on executor disk instead of the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Queries copy the session config on start, so only one at a time may override it.
_start_lock = Lock()


class StreamJob(ABC):
    """A checkpointed streaming query. Recreating a job on the same folder resumes it."""

    def __init__(self, checkpoint: Folder):
        self._checkpoint = checkpoint

    def start(self, interval: timedelta = PUBLISH_INTERVAL) -> StreamingQuery:
        """Run one micro-batch per interval until the returned query is stopped."""
        return self._start(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )

    def catch_up(self) -> Self:
        """Process all available input, then stop."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def run_for(
        self, duration: timedelta, interval: timedelta = PUBLISH_INTERVAL
    ) -> Self:
        """Run for ``duration``, processing at least one batch."""
        stop_event = Event()
        timer = Timer(duration.total_seconds(), stop_event.set)
        timer.start()
        try:
            self.run_until(stop_event, interval)
        finally:
            timer.cancel()
        return self

    def run_until(
        self, stop_event: Event, interval: timedelta = PUBLISH_INTERVAL
    ) -> None:
        """Run until ``stop_event`` is set, then stop once the current batch has finished."""
        query = self.start(interval)
        try:
            while not stop_event.is_set() and not query.awaitTermination(_POLL_SECONDS):
                continue
            last_completed_id = _last_batch_id(query)
            while _is_busy(query) and _last_batch_id(query) == last_completed_id:
                if query.awaitTermination(_POLL_SECONDS):
                    break
        finally:
            query.stop()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    def _prepare(self) -> None:
        """Run any setup required before the first batch. Called on every start."""

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        self._prepare()
        writer = self._writer().option("checkpointLocation", self._checkpoint.path)
        spark = self._checkpoint.spark
        # State store partitions are never coalesced at runtime, so set their count up front.
        shuffle_conf = {SHUFFLE_PARTITIONS: task_count(spark)}
        with _start_lock, tuned(
            spark, PARALLEL_WRITE_CONF | _ROCKSDB_STATE_CONF | shuffle_conf
        ):
            return writer.trigger(**trigger).start()


class BatchedJob(StreamJob):
    """A job that writes each micro-batch through ``foreachBatch``.

    After a failure, Spark replays the last batch with the same batch id, so ``apply`` must be
    idempotent.
    """

    def __init__(
        self, checkpoint: Folder, stream: DataFrame, output_mode: str = "append"
    ):
        super().__init__(checkpoint)
        self._stream = stream
        self._output_mode = output_mode

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the outputs."""

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # An aggregation commits its state only if the batch is consumed once and in full.
                if self._output_mode != "append":
                    batch_df = materialize(batch_df, self._checkpoint.spark)
                self.apply(batch_df, batch_id)

        writer = self._stream.writeStream.outputMode(self._output_mode)
        return writer.foreachBatch(process_batch)


def _is_busy(query: StreamingQuery) -> bool:
    status = query.status
    return status["isTriggerActive"] or status["message"].startswith("Initializing")


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None
