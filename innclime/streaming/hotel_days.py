"""The hotel-day table and the logic for merging a micro-batch into it.

The table has one row per hotel and date, and hotel attributes make up most of each row. Only ids
and totals are therefore shuffled per row, once and by hotel. The attributes are shuffled once per
hotel record and joined back in the write task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.operators.arrival import PAIR_COLUMNS
from innclime.operators.cells import TOTALS_COLUMNS, TOTALS_SCHEMA, sum_columns
from innclime.operators.joins import apply_bloom_filter
from innclime.schemas import DAY, PARTITION_COLUMNS, HOTEL, HOTEL_COLUMNS, ddl_of
from innclime.session import ROWS_PER_SALT_BUCKET, ROWS_PER_TASK, tasks_for_rows, tuned
from innclime.sources.folders import Folder, materialize
from innclime.sources.outputs import KeyedTable

KEY = ("hotel_id", "wthr_date")
# Batch ids are unique across runs: the run number followed by nine digits.
BATCHES_PER_RUN = 10**9

# A row holds the attributes of its key's earliest pair, the totals of all matches, and its lineage.
_SCHEMA = f"""
    {ddl_of(HOTEL + DAY)}, paired_us bigint, hotel_msg_id bigint, day_msg_id bigint,
    {TOTALS_SCHEMA}, run_number int
"""
_HOTEL_RECORD_COLUMNS = ("hotel_msg_id", *HOTEL_COLUMNS)
_DAY_RECORD_COLUMNS = ("day_msg_id", *PARTITION_COLUMNS)
# Allow inputs co-partitioned by hotel to join on hotel and message id without another shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class HotelDayTable(KeyedTable):
    """One row per hotel and date, sorted by month and then hotel for better compression."""

    def __init__(self, folder: Folder):
        order_by = (F.substring("wthr_date", 1, len("yyyy-MM")), *KEY)
        super().__init__(folder, _SCHEMA, KEY, cluster_by="wthr_date", order=order_by)

    def add(
        self, changes: DataFrame, hotels: DataFrame, days: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge ``changes`` into the table and return the upserted rows.

        ``changes`` must have ``KEY``, ``PAIR_COLUMNS`` and ``TOTALS_COLUMNS``. Its totals are added
        to rows from the same run; rows from earlier runs are overwritten. ``hotels`` and ``days``
        hold the full records that the pairs refer to.
        """
        spark = self.log.folder.spark
        run_number = batch_id // BATCHES_PER_RUN
        changes = changes.select(*KEY, *PAIR_COLUMNS, *TOTALS_COLUMNS)
        hotel_attrs, day_attrs = hotels.select(*_HOTEL_RECORD_COLUMNS), days.select(
            *_DAY_RECORD_COLUMNS
        )
        counts = hotel_attrs.groupBy("hotel_id").count()
        n_records, max_per_hotel = (
            n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
        )
        # Pre-aggregate before repartitioning to avoid skew when one hotel has many records.
        if max_per_hotel > ROWS_PER_SALT_BUCKET.of(spark):
            per_key = changes.groupBy(*KEY).agg(_earliest_pair(), *sum_columns())
            changes = materialize(per_key.select(*KEY, "earliest.*", *TOTALS_COLUMNS))
            hotel_attrs = apply_bloom_filter(hotel_attrs, changes, ["hotel_msg_id"])

        if (stored := self.versions(since=run_number * BATCHES_PER_RUN)) is None:
            combined = changes.withColumn("_batch", F.lit(None).cast("long"))
            n_rows = n_records * day_attrs.count()
        else:
            changes = materialize(changes)
            stored = _prefilter_stored_rows(
                stored.filter(F.col("run_number") == run_number), changes
            )
            combined = changes.unionByName(
                stored.select(*changes.columns, "_batch"), True
            )
            n_rows = combined.count()
            # A stored row's hotel and day records may already have been evicted from join state.
            dedup_columns = [
                name for name, dtype in hotel_attrs.dtypes if dtype != "double"
            ]
            hotel_attrs = hotel_attrs.unionByName(
                stored.select(*_HOTEL_RECORD_COLUMNS).dropDuplicates(dedup_columns)
            )
            day_attrs = materialize(
                day_attrs.union(stored.select(*_DAY_RECORD_COLUMNS)).distinct()
            )

        n_partitions = tasks_for_rows(spark, n_rows)
        join_keys = ["_hotel", "hotel_msg_id"]
        hotel_attrs = _repartition_by_hotel(hotel_attrs, n_partitions).dropDuplicates(
            join_keys
        )
        with_hotels = _merge_changes(
            _repartition_by_hotel(combined, n_partitions)
        ).join(hotel_attrs.hint("merge"), join_keys)
        enriched = with_hotels.join(day_attrs, "day_msg_id").withColumn(
            "run_number", F.lit(run_number)
        )
        with tuned(spark, _COPARTITIONED_JOIN_CONF):
            return self.upsert(enriched, batch_id)


def _prefilter_stored_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter stored rows to the changed date range, and Bloom-filter by key if changes are few."""
    date = F.col("wthr_date")
    min_date, max_date, n_changes = changes.agg(
        F.min(date), F.max(date), F.count("*")
    ).first()
    in_range = stored.filter(date.between(min_date, max_date) | date.isNull())
    has_few_changes = n_changes <= ROWS_PER_TASK.of(stored.sparkSession)
    return (
        materialize(apply_bloom_filter(in_range, changes, KEY))
        if has_few_changes
        else in_range
    )


def _repartition_by_hotel(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by ``_hotel``, a non-null hash of the hotel id that is safe in a join key."""
    return df.withColumn("_hotel", F.hash("hotel_id")).repartition(
        n_partitions, "_hotel"
    )


def _merge_changes(df: DataFrame) -> DataFrame:
    """For each changed key, add its changes (null ``_batch``) to the latest stored totals."""
    totals = (
        F.expr(
            f"coalesce(max_by({column}, _batch), 0)"
            f" + coalesce(sum(if(_batch is null, {column}, null)), 0) as {column}"
        )
        for column in TOTALS_COLUMNS
    )
    return (
        df.groupBy("_hotel", *KEY)
        .agg(_earliest_pair(), *totals, F.expr("bool_or(_batch is null) as is_changed"))
        .filter("is_changed")
        .select("_hotel", "wthr_date", "earliest.*", *TOTALS_COLUMNS)
    )


def _earliest_pair() -> Column:
    return F.min(F.struct(*PAIR_COLUMNS)).alias("earliest")
