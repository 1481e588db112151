"""Jobs that read, audit and compact the output topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.counts import coalesce_zero, weighted_count
from innclime.functions.dates import parse_date
from innclime.functions.keys import composite_key, key_date_text, key_prefix
from innclime.operators.decode import EMPTY, MALFORMED, decode, is_ok
from innclime.operators.joins import cross_join_periods
from innclime.operators.ordered import split_hot_groups, with_previous
from innclime.operators.records import compact, latest_by_key
from innclime.schemas import HOTEL_DAY, HOTEL_DAY_COLUMNS
from innclime.sources.folders import materialize, output_folder
from innclime.sources.outputs import save_table
from innclime.sources.tables import read_table, read_table_repartitioned


def published_table_view(
    spark: SparkSession, data_dir: str, view: str = "published_hotel_days"
) -> DataFrame:
    """Register the output topic's valid records as a typed temporary view with parsed dates."""
    records = _read_decoded_messages(spark, data_dir, *HOTEL_DAY_COLUMNS).filter(
        is_ok()
    )
    parsed = records.withColumn("wthr_date", parse_date("wthr_date"))
    parsed.select("msg_id", "msg_key", *HOTEL_DAY_COLUMNS).createOrReplaceTempView(view)
    return spark.table(view)


def published_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate hotel/date records in the output topic."""
    records = _read_decoded_messages(
        spark, data_dir, "hotel_id", "hotel_name", "wthr_date"
    ).filter(is_ok())
    return (
        records.groupBy(
            "hotel_id", "hotel_name", parse_date("wthr_date").alias("wthr_date")
        )
        .agg(F.count("hotel_id").alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def published_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the output topic's record count against hotels times dates plus duplicate keys."""
    messages = _read_decoded_messages(spark, data_dir, "hotel_id", "wthr_date")
    key_counts = messages.groupBy("status", "hotel_id", "wthr_date").count()
    # Wrap columns in a struct so that count_distinct counts null as a distinct value.
    totals = key_counts.agg(
        weighted_count("count").alias("n_messages"),
        weighted_count("count", F.col("status") == EMPTY).alias("n_deletes"),
        weighted_count("count", F.col("status") == MALFORMED).alias("n_malformed"),
        weighted_count("count", is_ok()).alias("n_records"),
        F.count_distinct(F.when(is_ok(), F.struct("hotel_id"))).alias("n_hotels"),
        F.count_distinct(F.when(is_ok(), F.struct("wthr_date"))).alias("n_dates"),
        F.count_if(is_ok()).alias("n_keys"),
        F.count_if(is_ok() & (F.col("count") > 1)).alias("n_repeated_keys"),
    )
    n_expected = F.col("n_hotels") * F.col("n_dates")
    return totals.select(
        "*",
        n_expected.alias("n_expected"),
        (n_expected - F.col("n_keys")).alias("n_missing"),
        (F.col("n_records") - F.col("n_keys")).alias("n_surplus"),
        (n_expected + F.col("n_repeated_keys") == F.col("n_records")).alias("balanced"),
    )


def published_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the latest record for each key in the output topic, excluding deleted keys."""
    compacted = compact(read_table(spark, data_dir, "published_messages"))
    return save_table(compacted, output_folder(spark, out_dir) / "compacted")


def published_hotel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hotel's live keys by key prefix, and how many have a non-null temperature."""
    messages = _read_decoded_messages(spark, data_dir, "avg_tmpr_c").withColumn(
        "live", F.col("status") != EMPTY
    )
    latest_records = latest_by_key(messages, ["msg_key"], ["live", "avg_tmpr_c"])
    prefix_counts = (
        latest_records.filter("live")
        .groupBy(key_prefix("msg_key").alias("prefix"))
        .agg(
            F.count("*").alias("n_keys"),
            F.count("avg_tmpr_c").alias("n_with_temperature"),
        )
    )
    hotels = _read_hotel_ids(spark, data_dir).withColumn(
        "prefix", F.col("hotel_id").cast("string")
    )
    return hotels.join(prefix_counts, "prefix", "left").select(
        "hotel_id",
        coalesce_zero("n_keys"),
        coalesce_zero("n_with_temperature"),
        F.try_divide("n_with_temperature", "n_keys").alias("coverage"),
    )


def published_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List expected hotel/date keys that have no live record, and unexpected live keys."""
    messages = read_table(spark, data_dir, "published_messages")
    flagged = messages.withColumn("live", F.col("msg_value").isNotNull())
    actual_keys = latest_by_key(
        flagged, ["msg_key"], ["live"], F.count("*").alias("n_messages")
    )
    dates = (
        messages.select(key_date_text("msg_key").alias("date_text")).distinct().dropna()
    )
    expected_keys = cross_join_periods(
        _read_hotel_ids(spark, data_dir), dates, ["hotel_id"]
    ).select(
        composite_key("hotel_id", "date_text").alias("msg_key"),
        F.lit(True).alias("expected"),
    )
    problem = (
        F.when(F.col("live").isNull(), "never_published")
        .when(F.col("expected") & ~F.col("live"), "deleted")
        .when(F.col("expected").isNull() & F.col("live"), "unexpected")
    )
    joined = expected_keys.join(actual_keys, "msg_key", "full")
    return joined.select(
        "msg_key", problem.alias("problem"), coalesce_zero("n_messages")
    ).dropna()


def published_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revision count, largest change and last change time of each republished mean."""
    decoded = _read_decoded_messages(spark, data_dir, "avg_tmpr_c").filter(is_ok())
    records = materialize(
        decoded.select("msg_key", "msg_id", "arrived_at", "avg_tmpr_c")
    )
    keys, order_by = ["msg_key"], ["msg_id"]
    lagged = with_previous(
        split_hot_groups(records, keys, order_by), keys, order_by, ["avg_tmpr_c"]
    )

    value_changed = ~F.col("current").eqNullSafe(F.col("previous"))
    revisions = lagged.groupBy("msg_key").agg(
        F.count("*").alias("n_records"),
        (F.count_if(value_changed) - 1).alias("n_changes"),
        F.min_by("avg_tmpr_c", "msg_id").alias("first_tmpr_c"),
        F.max_by("avg_tmpr_c", "msg_id").alias("last_tmpr_c"),
        F.max(F.abs(F.col("avg_tmpr_c") - F.col("previous.avg_tmpr_c"))).alias(
            "max_step_c"
        ),
        F.max_by("arrived_at", F.when(value_changed, F.col("msg_id"))).alias(
            "settled_at"
        ),
    )
    return revisions.filter(F.col("n_records") > 1)


def _read_decoded_messages(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return decode(
        read_table_repartitioned(spark, data_dir, "published_messages"),
        HOTEL_DAY,
        columns,
    )


def _read_hotel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_feed").select("hotel_id").distinct()
