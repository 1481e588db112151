"""Batch jobs that compute the daily mean temperature per hotel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.dates import parse_date
from innclime.functions.keys import format_key_part
from innclime.functions.temperature import mean_c, mean_f
from innclime.operators.cells import cell_day_totals
from innclime.operators.daily import hotel_day_means, verify_complete
from innclime.operators.days import filter_valid_days
from innclime.operators.decode import (
    decode,
    decode_hotels,
    decode_readings,
    encode_hotel_days,
    encode_readings,
    get_header,
)
from innclime.operators.hotels import deduplicate_hotels, densify_hotel_periods
from innclime.operators.records import compact, first_by_key
from innclime.operators.sizes import small_tasks
from innclime.schemas import PARTITION_COLUMNS, HOTEL_ATTRIBUTES, HOTEL_DAY
from innclime.sources.days_topic import publish_new_days, read_published_days
from innclime.sources.folders import materialize, output_folder
from innclime.sources.outputs import save_table
from innclime.sources.quarantine import quarantine_invalid
from innclime.sources.tables import read_table, read_table_repartitioned
from innclime.sources.topics import FolderTopic, open_topic


def hotel_daily_temperature(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    missing_as_zero: bool = False,
    recompute_geohash: bool = False,
) -> DataFrame:
    """Save the mean temperature per hotel and day feed date, computed from the full archive.

    A rerun overwrites the table. See ``hotel_day_means`` for the join logic and the
    ``missing_as_zero`` and ``recompute_geohash`` options.
    """
    readings = read_table(spark, data_dir, "weather_archive")
    means = hotel_day_means(
        read_table(spark, data_dir, "hotel_feed"),
        filter_valid_days(read_table(spark, data_dir, "day_feed")),
        readings,
        missing_as_zero,
        recompute_geohash,
    )
    with small_tasks(readings):
        return save_table(means, output_folder(spark, out_dir) / "hotel_daily")


def hotel_daily_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish one flat JSON record per hotel and day feed date, and read the records back.

    Hotels and days are deduplicated by keeping the first record. Dates are joined in their message
    key format, so a run never publishes duplicate keys. A rerun's records supersede earlier ones.
    """
    hotels = materialize(
        deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"), HOTEL_ATTRIBUTES)
    )
    day_records = filter_valid_days(
        read_table(spark, data_dir, "day_feed")
    ).withColumns(
        {"date_as_sent": F.col("wthr_date"), "wthr_date": format_key_part("wthr_date")}
    )
    days = first_by_key(
        day_records, ["wthr_date"], ["date_as_sent", *PARTITION_COLUMNS]
    )
    readings = read_table(spark, data_dir, "weather_archive")
    totals = cell_day_totals(
        readings.withColumn("wthr_date", format_key_part("wthr_date")), hotels
    )
    hotel_days = densify_hotel_periods(hotels, days, totals).withColumns(
        {
            "wthr_date": F.col("date_as_sent"),
            "avg_tmpr_f": mean_f(),
            "avg_tmpr_c": mean_c(),
        }
    )

    output_topic = open_topic(
        spark, topic or (output_folder(spark, out_dir) / "published").path
    )
    is_first_run = output_topic.read().isEmpty()
    with small_tasks(readings):
        output_topic.append(encode_hotel_days(hotel_days))
    latest_messages = (
        output_topic.read() if is_first_run else compact(output_topic.read())
    )
    columns = ["hotel_id", "hotel_name", "avg_tmpr_f", "avg_tmpr_c"]
    return decode(latest_messages, HOTEL_DAY, columns, trusted=True).select(
        "msg_key", "msg_value", *columns
    )


def archive_to_hotel_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: load the archive into topics, join with hotels, publish and validate.

    Each stage reads the previous stage's output, so missing numeric values default to 0, as they do
    for any consumer of the topics. Each run writes to its own ``run=N`` directory, and fails unless
    the output has exactly one record per hotel and date.
    """
    folder = output_folder(spark, out_dir).next_numbered("run")
    weather_topic, days_topic, output_topic = (
        FolderTopic(folder / name) for name in ("weather", "days", "published")
    )
    weather_topic.append(
        encode_readings(read_table_repartitioned(spark, data_dir, "weather_archive"))
    )
    publish_new_days(days_topic, read_table(spark, data_dir, "weather_archive"))

    hotel_messages = read_table(spark, data_dir, "hotel_messages")
    hotels = quarantine_invalid(
        decode_hotels(hotel_messages), folder / "decoded_hotels"
    )
    decoded_readings = decode_readings(weather_topic.read(), trusted=True)
    readings = quarantine_invalid(decoded_readings, folder / "decoded_weather")
    days = read_published_days(days_topic)
    with small_tasks(readings):
        hotel_days = hotel_day_means(hotels, days, readings)
        output_topic.append(encode_hotel_days(hotel_days, headers=["n"]))

    id_columns = ["hotel_id", "hotel_name", "geohash", "wthr_date"]
    mean_columns = ["avg_tmpr_f", "avg_tmpr_c"]
    decoded_output = decode(
        output_topic.read(), HOTEL_DAY, id_columns + mean_columns, trusted=True
    ).select(
        *id_columns,
        parse_date("wthr_date").alias("calendar_date"),
        *mean_columns,
        get_header("n", "bigint")
    )
    published = save_table(decoded_output, folder / "hotel_daily")
    with small_tasks(published):
        verify_complete(published, hotels, days)
    return published
