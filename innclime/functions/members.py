"""Parsing of JSON objects whose schema is not known in advance."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from innclime.schemas import WireField

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object into an array of ``name``, JSON ``type`` and ``value`` structs.

    Returns null unless the text is exactly one object. Duplicate names keep their last value.
    Spark's parser ignores trailing content, so the text is wrapped in an array and followed by a
    sentinel. The sentinel is the text's own MD5 digest, so the input cannot spoof it.
    """
    sentinel = F.md5(text)
    wrapped_json = F.format_string('[%s,{"%s":0}]', text, sentinel)
    objects = F.from_json(
        wrapped_json, "array<map<string,variant>>", _STRICT_JSON_OPTIONS
    )

    def extract_members(parsed: Column) -> Column:
        is_single_object = (F.size(parsed) == 2) & F.map_contains_key(
            F.get(parsed, 1), sentinel
        )
        return F.when(
            is_single_object, _bind_once(F.map_entries(parsed[0]), _deduplicate_members)
        )

    return _bind_once(objects, extract_members)


def expected_json_type(field: WireField) -> str:
    """Return the JSON type required for a wire format field."""
    return "string" if field.type == "string" else "number"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _deduplicate_members(entries: Column) -> Column:
    def build_member(name: Column) -> Column:
        value = F.element_at(F.filter(entries, lambda entry: entry["key"] == name), -1)[
            "value"
        ]
        return F.struct(
            name.alias("name"),
            _infer_json_type(value).alias("type"),
            value.alias("value"),
        )

    return F.transform(F.array_distinct(entries["key"]), build_member)


def _infer_json_type(value: Column) -> Column:
    json_types = {
        "VOID": "null",
        "STRI": "string",
        "BOOL": "boolean",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = F.create_map(
        *(F.lit(part) for pair in json_types.items() for part in pair)
    )
    prefix = F.left(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), F.lit(4))
    return F.coalesce(type_by_prefix[prefix], F.lit("number"))
