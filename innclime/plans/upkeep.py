"""Incremental updates that keep results current without a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.counts import coalesce_zero
from innclime.functions.dates import parse_date
from innclime.functions.keys import (
    composite_key,
    key_date_text,
    key_suffix,
    format_key_part,
)
from innclime.functions.temperature import mean_c
from innclime.operators.cells import (
    CELL_DAY_KEYS,
    sum_columns,
    cell_day_totals,
    daily_means,
)
from innclime.operators.days import distinct_valid_dates, distinct_date_strings
from innclime.operators.decode import decode, decode_hotels, is_ok
from innclime.operators.hotels import (
    deduplicate_hotels,
    densify_hotel_periods,
    join_hotels_by_cell,
)
from innclime.operators.joins import join_null_safe
from innclime.operators.merges import align_by_key
from innclime.operators.records import latest_by_key
from innclime.schemas import HOTEL_DAY
from innclime.sources.folders import materialize, output_folder
from innclime.sources.outputs import BatchLog, KeyedTable, add_partitions
from innclime.sources.quarantine import quarantine_invalid
from innclime.sources.tables import read_table, read_table_repartitioned

_TOTALS_SCHEMA = "cell_id bigint, wthr_date string, n bigint, sum_c double"


def hotel_daily_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert recomputed hotel-day means into the published state, and report the action per key.

    The first run bootstraps the table from the output topic. Later runs merge into the table.
    """
    table = KeyedTable(
        output_folder(spark, out_dir) / "published_state",
        "msg_key string, date_text string, avg_tmpr_c double",
        ["msg_key"],
        cluster_by="date_text",
    )
    date_text = key_date_text("msg_key").alias("date_text")
    messages = read_table_repartitioned(spark, data_dir, "published_messages")
    decoded = decode(messages, HOTEL_DAY, ["avg_tmpr_c"]).withColumn(
        "readable", is_ok()
    )
    latest_records = latest_by_key(decoded, ["msg_key"], ["readable", "avg_tmpr_c"])
    table.upsert(latest_records.filter("readable").select("*", date_text), batch=0)
    table.compact()
    target = table.read()

    key_formatted_date = {"wthr_date": format_key_part("wthr_date")}
    hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"))
    dates = distinct_date_strings(
        read_table(spark, data_dir, "day_feed").withColumns(key_formatted_date)
    )
    readings = read_table(spark, data_dir, "weather_archive").withColumns(
        key_formatted_date
    )
    hotel_days = densify_hotel_periods(hotels, dates, cell_day_totals(readings, hotels))
    msg_key = composite_key("hotel_id", "wthr_date").alias("msg_key")
    source = table.upsert(hotel_days.select(msg_key, mean_c()).select("*", date_text))

    previous_mean = F.col("old.avg_tmpr_c").alias("previous_tmpr_c")
    compared = align_by_key(target, source, ["msg_key"])
    return compared.select(
        "merged.msg_key", "action", "merged.avg_tmpr_c", previous_mean
    )


def late_readings_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late readings from the feed into the stored totals, and report the affected hotel-days.

    The state is a count and a sum per cell and date, built from the archive on the first run only.
    A ledger tracks applied messages in a bitmap, so a redelivered message is counted only once.
    """
    folder = output_folder(spark, out_dir)
    state = KeyedTable(
        folder / "cell_day_totals",
        _TOTALS_SCHEMA,
        CELL_DAY_KEYS,
        cluster_by="wthr_date",
    )
    if state.next_batch() == 0:
        state.upsert(cell_day_totals(read_table(spark, data_dir, "weather_archive")))
    state.compact()
    previous_totals = state.read()

    ledger = BatchLog(
        folder / "deliveries", f"{_TOTALS_SCHEMA}, block bigint, applied bigint"
    )
    entry = _build_ledger_entry(
        read_table(spark, data_dir, "weather_feed"), ledger.read()
    )
    ledger.append(entry, max(ledger.next_batch(), state.next_batch()))
    # Multiple batches are pending if an earlier run stopped between the ledger and state writes.
    pending_batches = range(state.next_batch(), ledger.next_batch())
    for batch_id in pending_batches:
        state.merge(ledger.read([batch_id]).filter("n > 0"), _add_totals, batch_id)

    hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"))
    dates = distinct_date_strings(read_table(spark, data_dir, "day_feed"))
    updated_keys = (
        ledger.read(pending_batches).filter("n > 0").select(*CELL_DAY_KEYS).distinct()
    )
    affected = join_null_safe(updated_keys, dates, ["wthr_date"], "left_semi")
    for stage, totals in (("before", previous_totals), ("after", state.read())):
        count = F.col("n").alias(f"n_{stage}")
        mean = mean_c().alias(f"avg_{stage}_c")
        affected = join_null_safe(
            affected, totals.select(*CELL_DAY_KEYS, count, mean), CELL_DAY_KEYS, "left"
        )
    return join_hotels_by_cell(hotels, affected).select(
        "hotel_id",
        "wthr_date",
        coalesce_zero("n_before"),
        "avg_before_c",
        "n_after",
        "avg_after_c",
    )


def new_hotel_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the full daily history of new hotels, and return the output table.

    A hotel is new if its id is in neither the hotel feed nor the output, so reruns are idempotent.
    """
    folder = output_folder(spark, out_dir)
    output = BatchLog(
        folder / "backfilled",
        "hotel_id bigint, hotel_name string, geohash string, wthr_date string, n bigint, "
        "avg_tmpr_c double",
    )
    messages = read_table(spark, data_dir, "hotel_messages")
    valid_hotels = quarantine_invalid(
        decode_hotels(messages), folder / "decoded_hotels"
    )
    feed_ids = read_table(spark, data_dir, "hotel_feed").select("hotel_id")
    existing_ids = feed_ids.union(output.read().select("hotel_id")).distinct()
    candidates = deduplicate_hotels(valid_hotels, ["hotel_name", "geohash"])
    new_hotels = materialize(candidates.join(existing_ids, "hotel_id", "left_anti"))

    if not new_hotels.isEmpty():
        dates = distinct_date_strings(read_table(spark, data_dir, "day_feed"))
        totals = cell_day_totals(
            read_table(spark, data_dir, "weather_archive"), new_hotels
        )
        history = densify_hotel_periods(new_hotels, dates, totals)
        output.append(
            history.withColumns({"avg_tmpr_c": mean_c(), "n": coalesce_zero("n")})
        )
    return output.read()


def new_days_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a partition of hotel means for each day feed date missing from the output topic.

    Partitions are written atomically and never modified, so a rerun adds only the missing ones.
    """
    messages = read_table(spark, data_dir, "published_messages")
    published_dates = messages.select(key_suffix("msg_key").alias("text")).distinct()
    unpublished_dates = materialize(
        distinct_valid_dates(read_table(spark, data_dir, "day_feed")).join(
            published_dates, F.col("wthr_date") == parse_date("text"), "left_anti"
        )
    )
    table = output_folder(spark, out_dir) / "hotel_days"
    table.create()
    partition_name = F.concat(F.lit("wthr_date="), F.col("wthr_date").cast("string"))
    missing_dates = unpublished_dates.filter(
        ~partition_name.isin(table.names("wthr_date="))
    )

    min_date, max_date = missing_dates.agg(
        F.min("wthr_date"), F.max("wthr_date")
    ).first()
    if min_date is not None:
        hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"))
        # Compare dates as strings so that predicate pushdown skips files outside the range.
        in_date_range = F.col("wthr_date").between(
            min_date.isoformat(), max_date.isoformat()
        )
        means = daily_means(
            read_table(spark, data_dir, "weather_archive").filter(in_date_range), hotels
        )
        hotel_days = densify_hotel_periods(hotels, missing_dates, means)
        columns = ["hotel_id", "wthr_date", coalesce_zero("n"), "avg_tmpr_c"]
        add_partitions(hotel_days.select(columns), table, ["wthr_date"])

    schema = "hotel_id bigint, wthr_date date, n bigint, avg_tmpr_c double"
    stored = (
        spark.read.schema(schema)
        .parquet(table.path)
        .join(unpublished_dates, "wthr_date", "left_semi")
    )
    return stored.select("hotel_id", "wthr_date", "n", "avg_tmpr_c")


def _build_ledger_entry(readings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the totals of messages not yet applied, plus their offsets as 64-bit bitmap blocks."""
    indexed = readings.selectExpr(
        "*", "msg_id >> 6 as block", "1L << int(msg_id & 63) as bit"
    )
    min_block, max_block = indexed.agg(F.min("block"), F.max("block")).first()
    ledger_in_range = ledger.filter(F.col("block").between(min_block, max_block))
    applied_bitmaps = ledger_in_range.groupBy("block").agg(
        F.bit_or("applied").alias("applied")
    )
    new_readings = indexed.join(applied_bitmaps, "block", "left").filter(
        "(coalesce(applied, 0) & bit) = 0"
    )
    new_bitmaps = new_readings.groupBy("block").agg(F.bit_or("bit").alias("applied"))
    return cell_day_totals(new_readings).unionByName(
        new_bitmaps, allowMissingColumns=True
    )


def _add_totals(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    return (
        stored.unionByName(delivered)
        .groupBy(*CELL_DAY_KEYS)
        .agg(*sum_columns(["n", "sum_c"]))
    )
