"""Monitoring jobs for the weather stream.

Both jobs keep a small aggregate in Spark's state store, without a watermark, and upsert the rows
that each micro-batch changes. Late messages simply update the table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innclime.functions.dates import arrival_time_us, to_micros, period_start
from innclime.functions.geohash import NO_CELL, point_to_cell, cell_to_geohash
from innclime.functions.temperature import is_finite
from innclime.functions.wire import is_well_formed
from innclime.operators.hotels import with_cell
from innclime.operators.joins import join_null_safe
from innclime.schemas import READING
from innclime.sources.folders import Folder
from innclime.sources.outputs import KeyedTable
from innclime.streaming.jobs import BatchedJob

_CELL_PERIOD = ("cell_id", "period")


class IngestMonitorJob(BatchedJob):
    """Counts messages, bytes and invalid messages per hour and partition of the weather topic."""

    def __init__(self, folder: Folder, messages: DataFrame):
        hour = F.timestamp_micros(
            period_start(arrival_time_us(), to_micros(timedelta(hours=1)))
        )
        metrics = messages.groupBy(hour.alias("hour_start"), "msg_partition").agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("msg_value").isNull()).alias("n_empty"),
            F.count_if(~is_well_formed("msg_value", READING)).alias("n_malformed"),
            F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("n_bytes"),
            F.max("msg_id").alias("last_msg_id"),
        )
        super().__init__(folder / "checkpoint", metrics, output_mode="update")
        keys = ["hour_start", "msg_partition"]
        self.table = KeyedTable(
            folder / "load", metrics.schema.toDDL(), keys, cluster_by="hour_start"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the updated metrics."""
        self.table.upsert(batch_df, batch_id)
        self.table.compact()

    def result(self) -> DataFrame:
        """Return the metrics table with each partition's share of the hourly message count."""
        share = F.col("n_messages") / F.sum("n_messages").over(
            Window.partitionBy("hour_start")
        )
        return self.table.read().withColumn("share", share)


class CellSilenceJob(BatchedJob):
    """Detects gaps longer than ``max_gap`` in the temperature readings of cells with hotels.

    Such a gap cannot fit inside a single period of length ``max_gap``. The state therefore needs
    only the first and last arrival time per cell and period, regardless of the number of readings.
    """

    def __init__(
        self,
        folder: Folder,
        hotel_records: DataFrame,
        readings: DataFrame,
        max_gap: timedelta = timedelta(hours=24),
    ):
        self._limit_us = folder.remember("_limit", to_micros(max_gap))
        located_hotels = with_cell(hotel_records).filter(F.col("cell_id") != NO_CELL)
        n_hotels = F.count_distinct("hotel_id").alias("n_hotels")
        self._watched = located_hotels.groupBy("cell_id").agg(n_hotels)

        # Readings that match no monitored cell still advance stream time, under a null cell_id.
        # There are at most 2^20 cells to broadcast.
        reading_cell = F.when(is_finite("avg_tmpr_c"), point_to_cell("lat", "lng"))
        cells = F.broadcast(located_hotels.select("cell_id").distinct())
        spans = (
            readings.join(cells, reading_cell == F.col("cell_id"), "left")
            .groupBy(
                "cell_id",
                period_start(arrival_time_us(), self._limit_us).alias("period"),
            )
            .agg(
                F.min(arrival_time_us()).alias("first_us"),
                F.max(arrival_time_us()).alias("last_us"),
            )
        )
        super().__init__(folder / "checkpoint", spans, output_mode="update")
        self.table = KeyedTable(
            folder / "alerts",
            "cell_id bigint, period bigint, first_us bigint, last_us bigint, until_us bigint, "
            "is_alert boolean",
            _CELL_PERIOD,
            cluster_by="period",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-evaluate gaps that are still open or end at or after the batch's earliest reading."""
        earliest_us = batch_df.agg(F.min("first_us")).first()[0]
        until_us = F.col("until_us")
        stored = self.table.read().filter(until_us.isNull() | (until_us >= earliest_us))
        unchanged = join_null_safe(stored, batch_df, _CELL_PERIOD, "left_anti").select(
            batch_df.columns
        )
        spans = batch_df.union(unchanged)

        next_arrival_us = F.lead("first_us").over(
            Window.partitionBy("cell_id").orderBy("period")
        )
        gap_us = F.coalesce(until_us, spans.agg(F.max("last_us")).scalar()) - F.col(
            "last_us"
        )
        evaluated = spans.withColumn("until_us", next_arrival_us)
        evaluated = evaluated.withColumn("is_alert", gap_us > self._limit_us)
        self.table.upsert(evaluated.exceptAll(stored), batch_id)
        self.table.compact()

    def result(self) -> DataFrame:
        """Return the alerts. An alert stays open, with a null end, until its cell reports again."""
        alerts = self.table.read().filter("is_alert").join(self._watched, "cell_id")
        return alerts.select(
            cell_to_geohash("cell_id").alias("cell"),
            F.timestamp_micros("last_us").alias("silent_from"),
            F.timestamp_micros("until_us").alias("silent_until"),
            "n_hotels",
        )
