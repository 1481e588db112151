"""Recover readings from malformed weather messages with lenient parsing."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.functions.geohash import is_valid_coordinate
from innclime.functions.members import (
    ascii_lower,
    expected_json_type,
    parse_json_members,
)
from innclime.operators.decode import OUT_OF_RANGE
from innclime.schemas import READING, READING_COLUMNS, WireField

RECOVERED = "recovered"
UNREADABLE = "unreadable"
BAD_FIELD = "bad_field"

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"


def recover_readings(messages: DataFrame) -> DataFrame:
    """Reparse each message, setting ``status`` and the reading columns (null unless recovered).

    A single-object array is unwrapped, field names are matched ignoring ASCII case, and unknown
    fields are dropped. A field with the wrong type or multiple case variants is rejected. Missing
    numbers default to 0, as they do in well-formed messages.
    """

    def find_members(field: WireField) -> Column:
        return F.filter(
            "_members", lambda member: ascii_lower(member["name"]) == field.name
        )

    def is_invalid(field: WireField) -> Column:
        has_valid_type = F.get(find_members(field), 0)["type"].isin(
            "null", expected_json_type(field)
        )
        return (F.size(find_members(field)) > 1) | ~has_valid_type

    def parse_value(field: WireField) -> Column:
        parsed = F.get(find_members(field), 0)["value"].try_cast(field.type)
        return parsed if field.type == "string" else F.coalesce(parsed, F.lit(0.0))

    status = (
        F.when(F.col("_members").isNull(), UNREADABLE)
        .when(reduce(or_, map(is_invalid, READING)), BAD_FIELD)
        .when(is_valid_coordinate("lat", "lng"), RECOVERED)
        .otherwise(OUT_OF_RANGE)
    )
    unwrapped = F.regexp_replace("msg_value", _JSON_ARRAY_PATTERN, "$1")
    return (
        messages.withColumn("_members", parse_json_members(unwrapped))
        .withColumns({field.column: parse_value(field) for field in READING})
        .withColumn("status", status)
        .withColumns(
            {c: F.when(F.col("status") == RECOVERED, F.col(c)) for c in READING_COLUMNS}
        )
        .drop("_members")
    )
