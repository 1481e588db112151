"""Jobs that load topics and decode their messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.keys import day_partition
from innclime.functions.wire import serialize_json
from innclime.operators.decode import (
    MALFORMED,
    decode,
    decode_days,
    decode_hotels,
    decode_readings,
    encode_readings,
    fail_on_unreadable,
    is_ok,
)
from innclime.operators.joins import lookup_join
from innclime.operators.recovery import RECOVERED, recover_readings
from innclime.schemas import (
    DAY_COLUMNS,
    PARTITION_COLUMNS,
    HOTEL_COLUMNS,
    READING,
    READING_COLUMNS,
)
from innclime.sources.archive import Archive, normalize_partition_values
from innclime.sources.days_topic import publish_new_days, read_published_days
from innclime.sources.folders import materialize, output_folder
from innclime.sources.loads import build_partition_filter, append_missing_rows
from innclime.sources.outputs import save_table
from innclime.sources.quarantine import route_messages
from innclime.sources.tables import read_table, read_table_repartitioned
from innclime.sources.topics import open_topic


def weather_topic_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Load the archive into the weather topic as JSON, partitioned by day of month.

    Returns the records read back from the topic. ``topic`` is a Kafka address or a directory.
    Subsequent runs are incremental and publish only the rows missing from the topic.
    """
    folder = output_folder(spark, out_dir)
    weather_topic = open_topic(spark, topic or (folder / "weather").path)
    readings = read_table_repartitioned(spark, data_dir, "weather_archive")
    if weather_topic.read().isEmpty():
        weather_topic.append(encode_readings(readings))
    else:
        append_missing_rows(
            readings.select(
                *PARTITION_COLUMNS, serialize_json(READING).alias("msg_value")
            ),
            decode(weather_topic.read(), READING, PARTITION_COLUMNS).select(
                *PARTITION_COLUMNS, "msg_value"
            ),
            lambda df: weather_topic.append(
                df.withColumn("msg_partition", day_partition("wthr_day"))
            ),
            folder / "weather_loaded",
        )
    records = decode(weather_topic.read(), READING, trusted=True)
    return records.select("msg_key", "msg_partition", *READING_COLUMNS)


def unique_days_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Load the archive's distinct days into the days topic, and read them back with their count."""
    days_topic = open_topic(
        spark, topic or (output_folder(spark, out_dir) / "days").path
    )
    publish_new_days(days_topic, read_table(spark, data_dir, "weather_archive"))
    n_loaded = days_topic.read().agg(F.count("*")).scalar().alias("n_loaded")
    return read_published_days(days_topic).select("msg_key", *DAY_COLUMNS, n_loaded)


def weather_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Decode weather messages into a typed table, and quarantine the invalid ones.

    With ``strict``, the first invalid message fails the job instead, and nothing is written.
    """
    decoded = decode_readings(
        read_table_repartitioned(spark, data_dir, "weather_messages")
    )
    if strict:
        decoded = fail_on_unreadable(decoded)
    routed = route_messages(decoded, output_folder(spark, out_dir) / "decoded_weather")
    return routed.select("msg_id", "status", *READING_COLUMNS, "n_defaulted")


def weather_quarantine_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover intact readings from malformed weather messages, and insert them into the archive.

    The archive stores each ``msg_id``, so reruns are idempotent. Unrecoverable messages stay in
    quarantine.
    """
    folder = output_folder(spark, out_dir)
    archive = Archive(folder / "archive")
    quarantine = folder / "weather_quarantine"
    raw_columns = ["msg_id", "arrived_at", "msg_value", "status"]
    decoded = decode(
        read_table_repartitioned(spark, data_dir, "weather_messages"), READING
    )
    malformed = save_table(
        decoded.filter(F.col("status") == MALFORMED).select(raw_columns), quarantine
    )

    recovery_results = materialize(recover_readings(malformed))
    recovered = recovery_results.filter(F.col("status") == RECOVERED).select(
        "msg_id", *READING_COLUMNS
    )
    archived_ids = archive.message_ids().filter(
        build_partition_filter(normalize_partition_values(recovered))
    )
    archive.insert(recovered.join(archived_ids, "msg_id", "left_anti"))
    save_table(
        recovery_results.filter(F.col("status") != RECOVERED).select(raw_columns),
        quarantine,
    )
    return recovery_results.select("msg_id", "status", *READING_COLUMNS)


def hotel_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Decode hotel messages into a typed table, and quarantine the malformed ones.

    With ``strict``, the first malformed message fails the job instead, and nothing is written.
    """
    decoded = decode_hotels(read_table(spark, data_dir, "hotel_messages"))
    if strict:
        decoded = fail_on_unreadable(decoded)
    routed = route_messages(decoded, output_folder(spark, out_dir) / "decoded_hotels")
    return routed.select("msg_id", "status", *HOTEL_COLUMNS)


def day_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the days topic, flagging duplicate dates and the records that are valid for the join.

    Malformed messages and messages with an incorrect key are quarantined.
    """
    decoded = decode_days(read_table(spark, data_dir, "day_messages"))
    routed = route_messages(decoded, output_folder(spark, out_dir) / "decoded_days")
    first_ids = (
        routed.filter(is_ok())
        .groupBy("wthr_date")
        .agg(F.min("msg_id").alias("first_id"))
    )
    is_duplicate = is_ok() & (F.col("msg_id") > F.col("first_id"))
    status = F.when(is_duplicate, "repeat").otherwise(F.col("status")).alias("status")
    joined = lookup_join(routed, first_ids, ["wthr_date"], ["msg_id"], "left")
    return joined.select("msg_id", status, *DAY_COLUMNS)
