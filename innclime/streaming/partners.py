"""Selects the inbox rows needed for one incremental step of a stream join."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.operators.arrival import WINDOW_US, select_with_role_prefix
from innclime.operators.days import filter_valid_days
from innclime.operators.hotels import with_cell
from innclime.operators.joins import join_null_safe
from innclime.streaming.inbox import MAX_TIMESTAMP_US, InputBatch, Inbox


class JoinInputs:
    """The hotel, day and weather join sides, where ``is_new`` marks rows of the current step.

    That flag is renamed to ``new_hotel``, ``new_day`` or ``new_weather``. A step emits only
    matches that include a new row, since earlier steps have already emitted the rest.
    """

    def __init__(
        self, hotels: DataFrame, readings: DataFrame, days: DataFrame | None = None
    ):
        self._hotels = with_cell(hotels)
        self._readings = readings
        self._days = days

    @classmethod
    def of(cls, inbox: Inbox, input_batch: InputBatch) -> Self:
        """Build the join inputs from a batch and the stored rows that it can match.

        A reading matches hotel-day pairs up to one window back, and the earlier record of a pair
        can be up to another window older. Stored readings are needed only if the batch contains
        hotels or days, so a typical weather-only batch never reads them.
        """
        pair_cutoff_us = input_batch.earliest() - 2 * WINDOW_US
        return cls(
            inbox.read("hotel", input_batch, pair_cutoff_us),
            inbox.read(
                "weather", input_batch, input_batch.earliest("hotel", "day") - WINDOW_US
            ),
            inbox.read("day", input_batch, pair_cutoff_us),
        )

    def hotels(self, *columns: str) -> DataFrame:
        """Return the hotel records with their id and cell."""
        return _as_join_side(self._hotels, "hotel", "hotel_id", "cell_id", *columns)

    def days(self, *columns: str) -> DataFrame:
        """Return the valid day records with their date."""
        return _as_join_side(
            filter_valid_days(self._days), "day", "wthr_date", *columns
        )

    def readings(
        self, preprocess: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        """Return readings in cells with hotels. ``preprocess`` filters them and adds ``cell_id``.

        A previously processed reading is kept only if its cell has a new hotel or its date has a
        new day record. The size of the cell broadcast is bounded by the grid.
        """
        cells = self._hotels.groupBy("cell_id").agg(
            F.bool_or("is_new").alias("has_new_hotel")
        )
        candidates = preprocess(self._readings).join(F.broadcast(cells), "cell_id")
        is_needed = F.expr("is_new or has_new_hotel")
        if self._days is not None:
            new_dates = (
                self.days().filter("new_day").select("wthr_date", "new_day").distinct()
            )
            candidates = join_null_safe(candidates, new_dates, ["wthr_date"], "left")
            is_needed |= F.col("new_day")
        return _as_join_side(
            candidates.filter(is_needed), "weather", "cell_id", "wthr_date", *columns
        )


def expire_join_state(inbox: Inbox, earliest_us: int) -> None:
    """Evict stored rows that cannot match any row arriving at or after ``earliest_us``."""
    pair_cutoff_us = earliest_us - 2 * WINDOW_US
    reading_cutoff_us = earliest_us - WINDOW_US
    inbox.forget(
        hotel=pair_cutoff_us,
        day=pair_cutoff_us,
        weather=reading_cutoff_us,
        rejected=MAX_TIMESTAMP_US,
    )


def _as_join_side(records: DataFrame, role: str, *columns: str) -> DataFrame:
    return select_with_role_prefix(records, role, f"is_new as new_{role}", *columns)
