"""Parquet-backed state for stream-stream joins.

Spark's built-in stream joins keep all rows of a key in one state store partition and drop rows
behind the watermark. Here one cell may hold a third of the readings and no data may be lost.
The jobs therefore write each micro-batch to a Parquet inbox and join it with earlier batches as
static tables, where hot keys can be salted.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innclime.functions.dates import arrival_time_us, to_micros, period_start
from innclime.sources.folders import Folder
from innclime.sources.outputs import BatchLog

# Sentinel bounds on arrival time, with headroom to add a window without overflow.
MIN_TIMESTAMP_US = -(1 << 62)
MAX_TIMESTAMP_US = 1 << 62

# Arrival time covered by one partition, which is the unit of eviction.
_PERIOD_US = to_micros(timedelta(days=4))

_log = logging.getLogger(__name__)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so they share a checkpoint, tagging each row's source in ``kind``."""
    tagged = (
        stream.withColumn("kind", F.lit(kind)) for kind, stream in streams.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


@dataclass(frozen=True)
class ArrivalRange:
    """The first and last arrival time in one (kind, period) partition of a batch."""

    batch: int
    kind: str
    period: int
    first_us: int
    last_us: int

    def subfolder(self) -> str:
        """Return the partition path relative to the batch folder."""
        return f"kind={self.kind}/period={self.period}"


@dataclass(frozen=True)
class InputBatch:
    """The input to one processing step. Batches after ``last_batch`` are not visible to it."""

    spans: Sequence[ArrivalRange]
    last_batch: int

    def earliest(self, *kinds: str) -> int:
        """Return the first arrival of ``kinds`` (default: all), or ``MAX_TIMESTAMP_US`` if none."""
        arrivals = (
            span.first_us for span in self.spans if span.kind in kinds or not kinds
        )
        return min(arrivals, default=MAX_TIMESTAMP_US)


class Inbox:
    """Stores the batches received so far. Reads prune partitions older than the requested range.

    With ``forgets``, rows are partitioned by arrival period so a batch can be partially evicted.
    """

    def __init__(self, folder: Folder, schema: StructType, forgets: bool = True):
        self._log = BatchLog(folder, StructType([*schema]).add("period", "long"))
        self._period = (
            period_start(arrival_time_us(), _PERIOD_US) if forgets else F.lit(0)
        )
        self._spans = {
            batch_id: self._stored_spans(batch_id) for batch_id in self._log.batches()
        }
        self._forgotten_us: dict[str, int] = {}

    def receive(self, batch_df: DataFrame, batch_id: int) -> InputBatch:
        """Idempotently store a batch, which must have ``kind`` and ``arrived_at`` columns."""
        self._log.append(
            batch_df.withColumn("period", self._period), batch_id, ["kind", "period"]
        )
        self._spans[batch_id] = self._stored_spans(batch_id)
        return InputBatch(self._spans[batch_id], batch_id)

    def spans(self) -> list[ArrivalRange]:
        """Return the arrival range of every stored partition."""
        return [span for spans in self._spans.values() for span in spans]

    def held(self, kind: str) -> DataFrame:
        """Return all stored rows of the given kind."""
        return self._rows(kind, self.spans())

    def read(
        self, kind: str, input_batch: InputBatch, since_us: int = MAX_TIMESTAMP_US
    ) -> DataFrame:
        """Read rows of ``kind`` from this batch (``is_new``) and older ones since ``since_us``."""
        if since_us <= self._forgotten_us.get(kind, MIN_TIMESTAMP_US):
            _log.warning(
                "Late rows may miss their %s partners, which are forgotten", kind
            )
        new_rows = self._rows(kind, input_batch.spans).withColumn("is_new", F.lit(True))
        prior_spans = (
            s
            for s in self.spans()
            if s.kind == kind and s.batch < input_batch.last_batch
        )
        if not (
            spans_in_range := [span for span in prior_spans if span.last_us >= since_us]
        ):
            return new_rows
        prior_rows = self._rows(kind, spans_in_range).filter(
            arrival_time_us() >= since_us
        )
        return new_rows.union(prior_rows.withColumn("is_new", F.lit(False)))

    def forget(self, **cutoffs_us: int) -> None:
        """Evict partitions whose rows all arrived before the cutoff for their kind.

        Partitions written by an earlier run are not deleted; reads prune them by arrival time.
        """
        latest_batch_id = max(self._spans, default=None)
        for batch_id, spans in list(self._spans.items()):
            folder = self._log.batch_folder(batch_id)
            expired = (
                span
                for span in spans
                if span.last_us < cutoffs_us.get(span.kind, MIN_TIMESTAMP_US)
            )
            evicted = [span for span in expired if folder.discard(span.subfolder())]
            self._spans[batch_id] = [span for span in spans if span not in evicted]
            for span in evicted:
                max_evicted_us = self._forgotten_us.get(span.kind, MIN_TIMESTAMP_US)
                self._forgotten_us[span.kind] = max(max_evicted_us, span.last_us)
            # Keep the latest batch's folder so that a replay does not write it again.
            if not self._spans[batch_id] and batch_id != latest_batch_id:
                folder.discard()
                del self._spans[batch_id]

    def _rows(self, kind: str, spans: Sequence[ArrivalRange]) -> DataFrame:
        folders = [
            self._log.batch_folder(s.batch) / s.subfolder()
            for s in spans
            if s.kind == kind
        ]
        return self._log.read_folders(folders).drop("period")

    def _stored_spans(self, batch_id: int) -> list[ArrivalRange]:
        folder = self._log.batch_folder(batch_id)
        if (cached_bounds := folder.recall("_spans")) is None:
            by_partition = self._log.read([batch_id]).groupBy("kind", "period")
            bounds = by_partition.agg(
                F.min(arrival_time_us()), F.max(arrival_time_us())
            ).collect()
            cached_bounds = folder.remember("_spans", bounds)
        spans = (ArrivalRange(batch_id, *row) for row in cached_bounds)
        return [span for span in spans if (folder / span.subfolder()).exists()]
