"""Helpers for building small input tables. All test hotels and readings are synthetic."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from innclime.functions.geohash import ALPHABET
from innclime.schemas import TABLE_SCHEMAS, WireFormat

START = datetime(2023, 2, 6, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table, and create any other missing table as empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            columns = (column.split() for column in ddl.split(", "))
            schema = pa.schema(
                [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
            )
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema), part_file
            )
    return str(data_dir)


def with_positions(rows: list[dict], first: int = 1) -> list[dict]:
    """Add sequential offsets, an arrival time and a partition to rows that lack them."""
    return [
        {"msg_id": msg_id, "arrived_at": START, "msg_partition": 0, **row}
        for msg_id, row in enumerate(rows, first)
    ]


def geohash(lat: float, lng: float, length: int = 4) -> str:
    """Encode a geohash with the standard algorithm: bisect alternating ranges, longitude first."""
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for step in range(5 * length):
        bounds = ranges[step % 2]
        midpoint = sum(bounds) / 2
        in_upper_half = (lng, lat)[step % 2] >= midpoint
        bounds[0 if in_upper_half else 1] = midpoint
        bits += "01"[in_upper_half]
    return "".join(ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5))


def hotel(hotel_id: int, coords: tuple[float, float], **overrides) -> dict:
    return {
        "hotel_id": hotel_id,
        "hotel_name": f"Inn {hotel_id}",
        "country": "XA",
        "city": "Town",
        "address": f"{hotel_id} High Street",
        "latitude": coords[0],
        "longitude": coords[1],
        "geohash": geohash(*coords),
        **overrides,
    }


def make_day(date: str | None, **overrides) -> dict:
    year, month, day_of_month = (
        date.split("-") if date and date.count("-") == 2 else [None] * 3
    )
    return {
        "msg_key": "dummy",
        "wthr_date": date,
        "wthr_year": year,
        "wthr_month": month,
        "wthr_day": day_of_month,
        **overrides,
    }


def make_reading(
    coords: tuple[float, float], date: str | None, celsius: float | None, **overrides
) -> dict:
    return {
        **make_day(date, msg_key=None),
        "lat": coords[0],
        "lng": coords[1],
        "avg_tmpr_c": celsius,
        "avg_tmpr_f": None if celsius is None else celsius / 0.5556 + 32,
        **overrides,
    }


def make_message(row: dict, fields: WireFormat) -> dict:
    """Serialize a row as a raw message, omitting non-finite numbers that JSON cannot represent."""
    values = {field.name: row.get(field.column) for field in fields}
    payload = {
        k: v for k, v in values.items() if not isinstance(v, float) or math.isfinite(v)
    }
    return {**row, "msg_value": json.dumps(payload, ensure_ascii=False)}
