"""Jobs that maintain serving tables and compacted logs with the latest row per key."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.functions.keys import key_date_text
from innclime.functions.temperature import mean_c, mean_f
from innclime.operators.cells import (
    CELL_DAY_KEYS,
    sum_columns,
    with_initial_totals,
    filter_to_place_cells,
    measured,
)
from innclime.operators.decode import EMPTY, decode, is_rejected
from innclime.operators.hotels import join_hotels_by_cell
from innclime.operators.joins import join_null_safe, cross_join_periods
from innclime.operators.records import latest_by_key
from innclime.schemas import HOTEL_DAY, HOTEL_DAY_COLUMNS, ddl_of
from innclime.sources.folders import Folder, materialize
from innclime.sources.outputs import BatchLog, KeyedTable
from innclime.sources.quarantine import QUARANTINE_SCHEMA, rejected_text
from innclime.sources.topics import TOMBSTONE_RETENTION, FolderTopic
from innclime.streaming.jobs import BatchedJob


class StaticHotelMeansJob(BatchedJob):
    """Maintains mean temperatures for a static set of hotels and dates from the weather stream.

    ``hotels`` has one row per id, with ``cell_id``. Spark's state store holds the running totals,
    one small row per cell and date. Each batch overwrites the rows of the cells that changed, so
    applying it is idempotent. There is no arrival window and no watermark.
    """

    def __init__(
        self, folder: Folder, hotels: DataFrame, dates: DataFrame, readings: DataFrame
    ):
        totals = (
            with_initial_totals(filter_to_place_cells(measured(readings), hotels))
            .groupBy(*CELL_DAY_KEYS)
            .agg(*sum_columns(), F.max("arrived_at").alias("last_arrived_at"))
        )
        super().__init__(folder / "checkpoint", totals, output_mode="update")
        self._hotels, self._dates = hotels, dates
        self.table = KeyedTable(
            folder / "table",
            "hotel_id bigint, wthr_date string, n bigint, avg_tmpr_f double, avg_tmpr_c double, "
            "last_arrived_at timestamp",
            ["hotel_id", "wthr_date"],
            cluster_by="wthr_date",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert means for hotels in changed cells. Table batch 0 holds the initial null rows."""
        tracked_totals = join_null_safe(
            batch_df, self._dates, ["wthr_date"], "left_semi"
        )
        means = join_hotels_by_cell(
            self._hotels, tracked_totals.select("*", mean_f(), mean_c())
        )
        self.table.upsert(means, batch_id + 1)
        self.table.compact()

    def result(self) -> DataFrame:
        """Return the serving table."""
        return self.table.read()

    def _prepare(self) -> None:
        """Seed a new table with null rows so that it is complete before any readings arrive."""
        null_columns = dict.fromkeys(
            ("avg_tmpr_f", "avg_tmpr_c", "last_arrived_at"), F.lit(None)
        )
        spine = cross_join_periods(self._hotels, self._dates, ["hotel_id"])
        self.table.upsert(spine.withColumns({"n": F.lit(0), **null_columns}), batch=0)


class PublishedServingJob(BatchedJob):
    """Consumes the output topic into a typed table with the latest record for each key.

    A delete is stored as a tombstone with its offset, so an older record that is read later
    cannot restore the key. Malformed messages go to ``quarantine`` and never overwrite a row.
    """

    def __init__(self, folder: Folder, messages: DataFrame):
        decoded = decode(messages, HOTEL_DAY).withColumn("msg_value", rejected_text())
        super().__init__(folder / "checkpoint", decoded)
        self._spark = folder.spark
        self.quarantine = BatchLog(folder / "quarantine", QUARANTINE_SCHEMA)
        self.table = KeyedTable(
            folder / "table",
            f"msg_key string, msg_id bigint, {ddl_of(HOTEL_DAY)}, "
            "deleted boolean, date_text string",
            ["msg_key"],
            cluster_by="date_text",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of decoded messages into the table and quarantine the rejected ones."""
        decoded = materialize(batch_df, self._spark)
        self.quarantine.append(decoded.filter(is_rejected()), batch_id)
        changes = decoded.filter(~is_rejected()).withColumn(
            "deleted", F.col("status") == EMPTY
        )
        self.table.merge(
            _newest(changes), lambda old, new: _newest(old.unionByName(new)), batch_id
        )
        self.table.compact()

    def result(self) -> DataFrame:
        """Return the serving table, excluding deleted keys."""
        return self.table.read().filter(~F.col("deleted")).drop("deleted", "date_text")


class CompactLogJob(BatchedJob):
    """Mirrors keyed records, read in offset order, to a topic and compacts it."""

    def __init__(
        self,
        folder: Folder,
        records: DataFrame,
        tombstone_retention: timedelta = TOMBSTONE_RETENTION,
    ):
        super().__init__(folder / "checkpoint", records)
        self.topic = FolderTopic(folder / "topic")
        self._keep_deletes = tombstone_retention

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the records, then compact the topic if enough of it is uncompacted."""
        self.topic.mirror(batch_df, batch_id)
        self.topic.clean(self._keep_deletes)

    def result(self) -> DataFrame:
        """Return the records in the topic."""
        return self.topic.read()


def _newest(records: DataFrame) -> DataFrame:
    latest = latest_by_key(
        records, ["msg_key"], ["msg_id", "deleted", *HOTEL_DAY_COLUMNS]
    )
    return latest.withColumn("date_text", key_date_text("msg_key"))
