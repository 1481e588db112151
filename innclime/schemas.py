"""Schema definitions for the input tables and JSON messages."""

from typing import NamedTuple


class WireField(NamedTuple):
    """One field of a JSON message: its name on the wire, its column name and its SQL type."""

    name: str
    column: str
    type: str


WireFormat = tuple[WireField, ...]

# Message formats that form the contract between topic producers and consumers.
HOTEL: WireFormat = (
    WireField("Id", "hotel_id", "bigint"),
    WireField("Name", "hotel_name", "string"),
    WireField("Country", "country", "string"),
    WireField("City", "city", "string"),
    WireField("Address", "address", "string"),
    WireField("Latitude", "latitude", "double"),
    WireField("Longitude", "longitude", "double"),
    WireField("GeoHash", "geohash", "string"),
)
DAY: WireFormat = (
    WireField("wthr_date", "wthr_date", "string"),
    WireField("year", "wthr_year", "string"),
    WireField("month", "wthr_month", "string"),
    WireField("day", "wthr_day", "string"),
)
TEMPERATURES: WireFormat = (
    WireField("avg_tmpr_f", "avg_tmpr_f", "double"),
    WireField("avg_tmpr_c", "avg_tmpr_c", "double"),
)
READING: WireFormat = (
    WireField("lng", "lng", "double"),
    WireField("lat", "lat", "double"),
    *TEMPERATURES,
    *DAY,
)
HOTEL_DAY: WireFormat = (*HOTEL, *TEMPERATURES, *DAY)

# Message key identifying the day records that should be processed.
DAY_KEY = "dummy"


def columns_of(fields: WireFormat) -> tuple[str, ...]:
    """Return the column names of a message format."""
    return tuple(field.column for field in fields)


def ddl_of(fields: WireFormat) -> str:
    """Return the DDL schema string for a message format's decoded columns."""
    return ", ".join(f"{field.column} {field.type}" for field in fields)


POSITION = ("msg_id", "arrived_at")
HOTEL_COLUMNS = columns_of(HOTEL)
HOTEL_ATTRIBUTES = HOTEL_COLUMNS[1:]
DAY_COLUMNS = columns_of(DAY)
PARTITION_COLUMNS = DAY_COLUMNS[1:]
READING_COLUMNS = columns_of(READING)
HOTEL_DAY_COLUMNS = columns_of(HOTEL + DAY + TEMPERATURES)

_POSITION_DDL = "msg_id bigint, arrived_at timestamp"
_PAYLOAD_DDL = "msg_key string, msg_value string"

TABLE_SCHEMAS = {
    "weather_archive": ddl_of(READING),
    "weather_feed": f"{_POSITION_DDL}, msg_partition int, {ddl_of(READING)}",
    "hotel_feed": f"{_POSITION_DDL}, {ddl_of(HOTEL)}",
    "day_feed": f"{_POSITION_DDL}, msg_key string, {ddl_of(DAY)}",
    "weather_messages": f"{_POSITION_DDL}, msg_partition int, {_PAYLOAD_DDL}",
    "hotel_messages": f"{_POSITION_DDL}, {_PAYLOAD_DDL}",
    "day_messages": f"{_POSITION_DDL}, {_PAYLOAD_DDL}",
    "published_messages": f"{_POSITION_DDL}, {_PAYLOAD_DDL}",
}
