"""Append-only changelogs of mean temperatures, emitted on every change or once per interval."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innclime.functions.dates import arrival_time_us, to_micros, period_start
from innclime.functions.geohash import NO_CELL
from innclime.functions.temperature import mean_c
from innclime.operators.arrival import (
    WINDOW_US,
    join_new_cell_readings,
    anti_join_readings,
)
from innclime.operators.cells import (
    CELL_DAY_KEYS,
    sum_columns,
    with_initial_totals,
    filter_to_place_cells,
    measured,
)
from innclime.operators.hotels import join_hotels_by_cell
from innclime.operators.joins import join_null_safe, cross_join_periods
from innclime.operators.ordered import running_totals, split_hot_groups
from innclime.schemas import POSITION
from innclime.sources.folders import Folder, materialize
from innclime.sources.outputs import BatchLog, KeyedTable
from innclime.streaming.inbox import MIN_TIMESTAMP_US, Inbox
from innclime.streaming.jobs import PUBLISH_INTERVAL
from innclime.streaming.partners import JoinInputs
from innclime.streaming.watermarked import ALLOWED_DELAY, WatermarkedJob

_ENTRY_KEY = ("hotel_msg_id", "wthr_date")
_READING_COLUMNS = (*POSITION, "lat", "lng", "wthr_date", "avg_tmpr_c")


class EagerChangelogJob(WatermarkedJob):
    """Appends every version of the mean for each entry (a hotel record and one of ``dates``).

    An entry is created when its hotel record arrives. If no matching reading has arrived yet, its
    first version has a null mean. Each reading within the arrival window then emits a new version.

    By default, readings are retained indefinitely so that late hotel records still match them. With
    ``forget_after``, they are retained only for records at most that far behind the watermark.
    """

    def __init__(
        self,
        folder: Folder,
        hotels: DataFrame,
        dates: DataFrame,
        readings: DataFrame,
        allowed_delay: timedelta = ALLOWED_DELAY,
        forget_after: timedelta | None = None,
    ):
        hotels = hotels.select(*POSITION, "hotel_id", "geohash")
        super().__init__(
            folder, readings.select(*_READING_COLUMNS), allowed_delay, hotel=hotels
        )
        self.inbox = Inbox(
            folder / "inbox", self._row_schema, forgets=forget_after is not None
        )
        self._forget_after = forget_after
        self._dates = dates
        totals_schema = "hotel_msg_id bigint, wthr_date string, cell_id bigint, n bigint, sum_c double"
        self._totals = KeyedTable(
            folder / "totals", totals_schema, _ENTRY_KEY, cluster_by="wthr_date"
        )
        self._log = BatchLog(
            folder / "changelog", f"{totals_schema}, hotel_id bigint, emitted_us bigint"
        )

    def result(self) -> DataFrame:
        """Return all versions emitted so far."""
        emitted_at = F.timestamp_micros("emitted_us").alias("emitted_at")
        versions = self._log.read()
        return versions.select(
            "hotel_msg_id", "hotel_id", "wthr_date", "n", mean_c(), emitted_at
        )

    def _append(self, arrived_df: DataFrame, due_df: DataFrame, batch_id: int) -> None:
        input_batch = self.inbox.receive(due_df, batch_id)
        if not input_batch.spans:
            return
        if batch_id not in self._log.batches():
            join_inputs = JoinInputs(
                self.inbox.read(
                    "hotel", input_batch, input_batch.earliest() - WINDOW_US
                ),
                self.inbox.read(
                    "weather", input_batch, input_batch.earliest("hotel") - WINDOW_US
                ),
            )
            self._log.append(self._versions(join_inputs), batch_id)
        appended = self._log.read([batch_id]).filter(F.col("n") > 0)
        self._totals.upsert(_latest_totals(appended, *_ENTRY_KEY, "cell_id"), batch_id)
        self._totals.compact()
        if self._forget_after is not None:
            cutoff_us = (
                self._watermark_us(batch_id) - to_micros(self._forget_after) - WINDOW_US
            )
            self.inbox.forget(hotel=cutoff_us, weather=cutoff_us)

    def _versions(self, join_inputs: JoinInputs) -> DataFrame:
        """Return null versions for new entries without readings, plus updates for all entries."""
        hotels = join_inputs.hotels()
        candidates = join_inputs.readings(measured, "avg_tmpr_c")
        readings = materialize(
            join_null_safe(candidates, self._dates, ["wthr_date"], "left_semi")
        )

        entries = cross_join_periods(
            hotels.filter("new_hotel"), self._dates, ["hotel_msg_id"]
        )
        unmatched = anti_join_readings(entries, "hotel_us", readings, ahead_us=0)
        null_versions = unmatched.withColumn("n", F.lit(0))
        versions = self._corrections(hotels, readings).unionByName(
            null_versions, allowMissingColumns=True
        )
        return versions.withColumn("emitted_us", F.greatest("hotel_us", "weather_us"))

    def _corrections(self, hotels: DataFrame, readings: DataFrame) -> DataFrame:
        """Return one version per new match, accumulating from the entry's stored totals."""
        increments = with_initial_totals(join_new_cell_readings(hotels, readings))
        affected_keys = readings.select(*CELL_DAY_KEYS).distinct()
        stored = join_null_safe(
            self._totals.read(), affected_keys, CELL_DAY_KEYS, "left_semi"
        )

        order_by = ["weather_us", "weather_msg_id"]
        prior_totals = stored.withColumns(
            dict.fromkeys(order_by, F.lit(MIN_TIMESTAMP_US))
        )
        combined = increments.unionByName(prior_totals, allowMissingColumns=True)
        split_groups = split_hot_groups(
            combined, CELL_DAY_KEYS, order_by, like=readings
        )
        cumulative = running_totals(
            split_groups, _ENTRY_KEY, order_by, {"n": "n", "sum_c": "sum_c"}
        )
        return cumulative.filter(F.col("weather_us") != MIN_TIMESTAMP_US)


class ThrottledUpdatesJob(WatermarkedJob):
    """Appends at most one update per hotel, date and arrival-time interval.

    ``hotels`` (one row per id, with ``cell_id``) and ``dates`` are static tables. The state store
    holds the totals of each cell's open intervals, which are joined to the hotels on flush.
    A late reading emits an additional update for its own interval.
    """

    def __init__(
        self,
        folder: Folder,
        hotels: DataFrame,
        dates: DataFrame,
        readings: DataFrame,
        interval: timedelta = PUBLISH_INTERVAL,
        allowed_delay: timedelta = ALLOWED_DELAY,
    ):
        self._hotels, self._dates = hotels, dates
        self._interval_us = folder.remember("_interval", to_micros(interval))
        hotel_readings = filter_to_place_cells(
            measured(readings.select(*_READING_COLUMNS)), hotels
        )
        # A reading is due at the end of its interval, so event time runs up to one interval ahead.
        super().__init__(folder, hotel_readings, allowed_delay + interval)
        self._totals = KeyedTable(
            folder / "totals",
            "cell_id bigint, wthr_date string, n bigint, sum_c double",
            CELL_DAY_KEYS,
            cluster_by="wthr_date",
        )
        self._log = BatchLog(
            folder / "updates",
            "hotel_id bigint, wthr_date string, flushed_at timestamp, n_new bigint, n bigint, "
            "avg_tmpr_c double",
        )

    def result(self) -> DataFrame:
        """Return all updates emitted so far."""
        return self._log.read()

    def _due_us(self) -> Column:
        return period_start(arrival_time_us(), self._interval_us) + self._interval_us

    def _reduced(self, df: DataFrame) -> DataFrame:
        # The state store requires the key's nullability to be the same in every batch.
        cell_id = F.coalesce("cell_id", F.lit(NO_CELL)).alias("cell_id")
        return (
            with_initial_totals(df)
            .groupBy(cell_id, "wthr_date", "due_at")
            .agg(*sum_columns(["n", "sum_c"]))
        )

    def _append(self, arrived_df: DataFrame, due_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._totals.next_batch() or due_df.isEmpty():
            return
        flushed = join_null_safe(
            due_df, self._dates, ["wthr_date"], "left_semi"
        ).selectExpr(*CELL_DAY_KEYS, "due_at as flushed_at", "n as n_new", "n", "sum_c")
        stored = join_null_safe(
            self._totals.read(), flushed, CELL_DAY_KEYS, "left_semi"
        )
        # Each cell and date has one row per interval, so the time range bounds the partition size.
        running_window = Window.partitionBy(*CELL_DAY_KEYS).orderBy("flushed_at")
        updates = materialize(
            flushed.unionByName(stored, allowMissingColumns=True)
            .withColumns(
                {
                    column: F.sum(column).over(running_window)
                    for column in ("n", "sum_c")
                }
            )
            .filter(F.col("flushed_at").isNotNull())
        )
        self._log.append(
            join_hotels_by_cell(self._hotels, updates).select("*", mean_c()), batch_id
        )
        self._totals.upsert(_latest_totals(updates, *CELL_DAY_KEYS), batch_id)
        self._totals.compact()


def _latest_totals(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the totals of each key's latest version, i.e. the one with the highest count."""
    return versions.groupBy(*keys).agg(
        F.max("n").alias("n"), F.max_by("sum_c", "n").alias("sum_c")
    )
