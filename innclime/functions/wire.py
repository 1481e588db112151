"""Validation, deserialization and serialization of flat JSON messages.

``from_json`` alone is too permissive for a strict schema. It ignores unknown fields and trailing
content, and coerces numbers to strings. Flat objects with known fields form a regular language,
so one regex built from the wire format rejects those cases in a single pass over the text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from innclime.functions.temperature import finite_or_null
from innclime.schemas import WireFormat

CORRUPT_RECORD_COLUMN = "_unreadable"

# RFC 8259 tokens. Groups use possessive quantifiers, so input of any length matches in linear time.
_WHITESPACE = r"[ \t\r\n]*"
_INTEGER = r"-?(?:0|[1-9]\d*)"
_UNESCAPED = r'[^"\\\x00-\x1f]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_VALUE_PATTERNS = {
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(?:\.\d+)?(?:[eE][+-]?\d+)?",
    "string": rf'"{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"',
}


def is_well_formed(column: str, fields: WireFormat) -> Column:
    """Check for exactly one JSON object with only these fields, each correctly typed or null."""
    return F.col(column).rlike(well_formed_pattern(fields))


def well_formed_pattern(fields: WireFormat) -> str:
    """Build the regex that validates a message against the wire format.

    The canonical layout (all fields in order, no whitespace) is tried first as it is twice as fast.
    """
    canonical_layout = ",".join(
        f'"{field.name}":(?:{_VALUE_PATTERNS[field.type]}|null)' for field in fields
    )
    member = rf"(?:{_member_pattern(fields, str)}|{_member_pattern(fields, _escaped_name_pattern)}){_WHITESPACE}"
    any_layout = rf"{_WHITESPACE}(?:{member}(?:,{_WHITESPACE}{member})*+)?+"
    return rf"\A{_WHITESPACE}\{{(?:{canonical_layout}|{any_layout})\}}{_WHITESPACE}\z"


def deserialize_json(column: str, fields: WireFormat) -> Column:
    """Parse JSON into a struct with wire field names, plus ``CORRUPT_RECORD_COLUMN`` for errors."""
    schema = ", ".join(f"`{field.name}` {field.type}" for field in fields)
    options = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    return F.from_json(column, f"{schema}, {CORRUPT_RECORD_COLUMN} string", options)


def serialize_json(fields: WireFormat) -> Column:
    """Serialize the row as a JSON object, keeping null fields. NaN and infinities become null."""
    members = (
        (
            finite_or_null(field.column)
            if field.type == "double"
            else F.col(field.column)
        ).alias(field.name)
        for field in fields
    )
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def _member_pattern(fields: WireFormat, name_to_pattern: Callable[[str], str]) -> str:
    """Build a regex matching any single ``"name": value`` pair in the wire format."""
    alternatives = []
    for sql_type, value_pattern in _VALUE_PATTERNS.items():
        if names := "|".join(
            name_to_pattern(field.name) for field in fields if field.type == sql_type
        ):
            alternatives.append(
                rf'"(?:{names})"{_WHITESPACE}:{_WHITESPACE}(?:{value_pattern}|null)'
            )
    return "|".join(alternatives)


def _escaped_name_pattern(name: str) -> str:
    """Build a regex matching the name with each character either literal or Unicode-escaped."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
