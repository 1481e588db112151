"""Standalone jobs that write the two windowed stream joins to append-only tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from innclime.functions.dates import arrival_time_us, to_micros
from innclime.operators.arrival import (
    WINDOW,
    WINDOW_US,
    select_with_role_prefix,
    join_new_cell_readings,
    join_new_hotel_days,
    filter_within_window,
    within_window,
    anti_join_readings,
)
from innclime.operators.cells import located
from innclime.operators.days import filter_valid_days
from innclime.operators.joins import join_null_safe
from innclime.schemas import POSITION
from innclime.session import task_count
from innclime.sources.folders import Folder
from innclime.sources.outputs import BatchLog
from innclime.streaming.inbox import InputBatch, Inbox
from innclime.streaming.jobs import StreamJob
from innclime.streaming.partners import JoinInputs, expire_join_state
from innclime.streaming.watermarked import ALLOWED_DELAY, WatermarkedJob

_SALT_BUCKETS_PER_TASK = 8


class HotelDaySpineJob(StreamJob):
    """Appends each pair of hotel and day records once, using Spark's stream-stream join.

    Hotels are salted and each day is replicated to every salt bucket, which spreads buffered hotels
    evenly across the state store. By default, state is retained indefinitely and late rows are
    never dropped. With ``forget_after`` as the watermark delay, rows that much older than the
    window are evicted and rows behind the watermark are dropped.
    """

    def __init__(
        self,
        folder: Folder,
        hotels: DataFrame,
        days: DataFrame,
        forget_after: timedelta | None = None,
    ):
        super().__init__(folder / "checkpoint")
        self._output = folder / "pairs"
        n_buckets = folder.remember(
            "_lanes", _SALT_BUCKETS_PER_TASK * task_count(folder.spark)
        )

        def prepare_side(
            df: DataFrame, role: str, salt_expr: str, *columns: str
        ) -> DataFrame:
            salted = select_with_role_prefix(
                df, role, f"arrived_at as {role}_at", f"{salt_expr} as lane", *columns
            )
            if forget_after is None:
                return salted
            return salted.withWatermark(
                f"{role}_at", f"{forget_after.total_seconds()} seconds"
            )

        hash_salt = f"pmod(hash(msg_id), {n_buckets})"
        all_salts = f"explode(sequence(0, {n_buckets - 1}))"
        joined = prepare_side(hotels, "hotel", hash_salt, "hotel_id", "geohash").join(
            prepare_side(filter_valid_days(days), "day", all_salts, "wthr_date"), "lane"
        )
        # Spark evicts state using this range. The margin covers DST in the session time zone.
        max_gap = F.lit(WINDOW + timedelta(hours=2))
        in_time_range = F.col("hotel_at").between(
            F.col("day_at") - max_gap, F.col("day_at") + max_gap
        )
        self._pairs = filter_within_window(joined.filter(in_time_range)).select(
            "hotel_msg_id",
            "day_msg_id",
            "hotel_id",
            "geohash",
            "wthr_date",
            F.timestamp_micros("paired_us").alias("paired_at"),
        )

    def result(self) -> DataFrame:
        """Return all pairs written so far."""
        self._output.create()
        return self._output.spark.read.schema(self._pairs.schema).parquet(
            self._output.path
        )

    def _writer(self) -> DataStreamWriter:
        return self._pairs.writeStream.format("parquet").option(
            "path", self._output.path
        )


class HotelDayReadingsJob(WatermarkedJob):
    """Left-joins hotel-day pairs to readings, appending each match or one null row if unmatched.

    A match is appended as soon as all three records have arrived. A null row cannot be retracted,
    so it is emitted only after the weather watermark passes the end of the pair's window.

    By default, join state is retained indefinitely so that late hotels and days still match. With
    ``forget_after``, it is retained only for records at most that far behind the watermark.
    """

    def __init__(
        self,
        folder: Folder,
        hotels: DataFrame,
        days: DataFrame,
        readings: DataFrame,
        allowed_delay: timedelta = ALLOWED_DELAY,
        forget_after: timedelta | None = None,
    ):
        super().__init__(
            folder,
            readings.select(*POSITION, "lat", "lng", "wthr_date", "avg_tmpr_c"),
            allowed_delay,
            hotel=hotels.select(*POSITION, "hotel_id", "geohash"),
            day=days.select(*POSITION, "msg_key", "wthr_date"),
        )
        self.inbox, self._closed = (
            Inbox(folder / name, self._row_schema, forgets=forget_after is not None)
            for name in ("inbox", "closed")
        )
        self._forget_after = forget_after
        self._output = BatchLog(
            folder / "rows",
            "hotel_msg_id bigint, day_msg_id bigint, weather_msg_id bigint, hotel_id bigint, "
            "wthr_date string, avg_tmpr_c double",
        )

    def result(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._output.read()

    def _due_us(self) -> Column:
        return arrival_time_us() + F.when(self._waits(), WINDOW_US).otherwise(0)

    def _waits(self) -> Column:
        """Buffer hotels and days until their window closes; readings only advance the watermark."""
        return F.col("kind").isin("hotel", "day")

    def _append(self, arrived_df: DataFrame, due_df: DataFrame, batch_id: int) -> None:
        input_batch = self.inbox.receive(arrived_df, batch_id)
        closed_batch = self._closed.receive(due_df.filter(self._waits()), batch_id)
        output_df = self._output.read([])
        if input_batch.spans:
            output_df = output_df.unionByName(
                self._new_matches(input_batch), allowMissingColumns=True
            )
        if closed_batch.spans:
            output_df = output_df.unionByName(
                self._unmatched(closed_batch, input_batch), allowMissingColumns=True
            )
        self._output.append(output_df, batch_id)
        if self._forget_after is not None:
            cutoff_us = self._watermark_us(batch_id) - to_micros(
                self._forget_after + WINDOW
            )
            for inbox in (self.inbox, self._closed):
                expire_join_state(inbox, cutoff_us)

    def _new_matches(self, input_batch: InputBatch) -> DataFrame:
        join_inputs = JoinInputs.of(self.inbox, input_batch)
        readings = join_inputs.readings(located, "avg_tmpr_c")
        day_readings = join_null_safe(readings, join_inputs.days(), ["wthr_date"])
        flagged = day_readings.withColumn(
            "new_weather", F.col("new_day") | F.col("new_weather")
        )
        matches = join_new_cell_readings(
            join_inputs.hotels(), flagged, reach_us=2 * WINDOW_US
        )
        return filter_within_window(matches).filter(
            within_window("paired_us", "weather_us")
        )

    def _unmatched(
        self, closed_batch: InputBatch, input_batch: InputBatch
    ) -> DataFrame:
        """Return pairs that have no reading when the window of their later record closes."""
        since_us = closed_batch.earliest() - WINDOW_US
        join_inputs = JoinInputs(
            self._closed.read("hotel", closed_batch, since_us),
            self.inbox.read("weather", input_batch, since_us).withColumn(
                "is_new", F.lit(False)
            ),
            self._closed.read("day", closed_batch, since_us),
        )
        pairs = join_new_hotel_days(join_inputs.hotels(), join_inputs.days())
        return anti_join_readings(pairs, "paired_us", join_inputs.readings(located))
