"""Conversion between raw JSON messages and typed rows.

Decoding never drops a message. It adds a ``status`` column so the caller can decide whether to
use, quarantine or fail on invalid messages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.functions.counts import coalesce_zero
from innclime.functions.geohash import is_valid_coordinate
from innclime.functions.keys import composite_key, day_partition
from innclime.functions.wire import (
    CORRUPT_RECORD_COLUMN,
    deserialize_json,
    is_well_formed,
    serialize_json,
)
from innclime.schemas import DAY, DAY_KEY, HOTEL, HOTEL_DAY, READING, WireFormat

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"
WRONG_KEY = "wrong_key"


def decode(
    messages: DataFrame,
    fields: WireFormat,
    columns: Sequence[str] | None = None,
    trusted: bool = False,
) -> DataFrame:
    """Add ``status`` and the decoded fields, which are null unless the status is ``ok``.

    A null value is ``empty``. A value that is not exactly one JSON object, or has an unknown or
    mistyped field, is ``malformed``. ``columns`` limits which fields are converted; all are still
    validated. ``trusted`` skips validating the raw JSON, for records that the job itself wrote.
    """
    selected_fields = tuple(
        field for field in fields if columns is None or field.column in columns
    )
    # Always parse integers, since that is the only way to detect 64-bit overflow.
    fields_to_parse = tuple(
        field for field in fields if field in selected_fields or field.type == "bigint"
    )
    parsed = deserialize_json("msg_value", fields_to_parse)
    if not trusted:
        parsed = F.when(is_well_formed("msg_value", fields), parsed)
    is_parsed = f"_parsed is not null and _parsed.{CORRUPT_RECORD_COLUMN} is null"
    # The explode blocks predicate pushdown, so later filters don't parse the JSON again.
    return messages.withColumn("_parsed", F.explode(F.array(parsed))).selectExpr(
        *messages.columns,
        f"if(msg_value is null, '{EMPTY}', if({is_parsed}, '{OK}', '{MALFORMED}')) as status",
        *(
            f"if({is_parsed}, _parsed.{field.name}, null) as {field.column}"
            for field in selected_fields
        ),
    )


def decode_readings(messages: DataFrame, trusted: bool = False) -> DataFrame:
    """Decode weather messages. Missing numbers default to 0 and are counted in ``n_defaulted``.

    A reading with invalid coordinates keeps its fields and is marked ``out_of_range``.
    """
    n_missing = sum(
        F.col(column).isNull().cast("int") for column in _numeric_columns(READING)
    )
    decoded = decode(messages, READING, trusted=trusted).withColumns(
        {"n_defaulted": F.when(is_ok(), n_missing), **_missing_as_zero(READING)}
    )
    is_out_of_range = is_ok() & ~is_valid_coordinate("lat", "lng")
    status = F.when(is_out_of_range, OUT_OF_RANGE).otherwise(F.col("status"))
    return decoded.withColumn("status", status)


def decode_hotels(messages: DataFrame) -> DataFrame:
    """Decode hotel messages. Missing numbers, including the id, default to 0."""
    return decode(messages, HOTEL).withColumns(_missing_as_zero(HOTEL))


def decode_days(messages: DataFrame) -> DataFrame:
    """Decode day messages. Those not keyed by ``DAY_KEY`` keep their fields as ``wrong_key``."""
    has_wrong_key = is_ok() & ~F.col("msg_key").eqNullSafe(DAY_KEY)
    status = F.when(has_wrong_key, WRONG_KEY).otherwise(F.col("status"))
    return decode(messages, DAY).withColumn("status", status)


def is_ok() -> Column:
    """Return whether a decoded message is valid."""
    return F.expr(f"status = '{OK}'")


def is_rejected() -> Column:
    """Return whether to quarantine a decoded message. Empty messages have no payload to keep."""
    return ~F.col("status").isin(OK, EMPTY)


def fail_on_unreadable(decoded: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing at execution on a malformed or out-of-range message."""
    error_message = F.format_string("Message %d is %s", "msg_id", "status")
    is_readable = ~F.col("status").isin(MALFORMED, OUT_OF_RANGE)
    return decoded.filter(F.assert_true(is_readable, error_message).isNull())


def encode_readings(readings: DataFrame) -> DataFrame:
    """Encode records for the weather topic, unkeyed and partitioned by day of month."""
    return readings.select(
        day_partition("wthr_day").alias("msg_partition"),
        serialize_json(READING).alias("msg_value"),
    )


def encode_days(days: DataFrame) -> DataFrame:
    """Encode records for the days topic."""
    return days.select(
        F.lit(DAY_KEY).alias("msg_key"), serialize_json(DAY).alias("msg_value")
    )


def encode_hotel_days(hotel_days: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Encode records for the output topic, keyed by ``hotel_id/date``.

    Columns in ``headers`` are sent as message headers, as the value schema allows no extra fields.
    """
    message_columns = [
        composite_key("hotel_id", "wthr_date").alias("msg_key"),
        serialize_json(HOTEL_DAY).alias("msg_value"),
    ]
    if headers:
        entries = [
            part
            for name in headers
            for part in (F.lit(name), F.col(name).cast("string"))
        ]
        message_columns.append(F.create_map(entries).alias("msg_headers"))
    return hotel_days.select(message_columns)


def get_header(name: str, sql_type: str) -> Column:
    """Return a message header as a column cast to ``sql_type``."""
    return F.col("msg_headers")[name].cast(sql_type).alias(name)


def _numeric_columns(fields: WireFormat) -> list[str]:
    return [field.column for field in fields if field.type != "string"]


def _missing_as_zero(fields: WireFormat) -> dict[str, Column]:
    return {
        column: F.when(is_ok(), coalesce_zero(column))
        for column in _numeric_columns(fields)
    }
