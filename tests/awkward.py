"""Small edge-case tables. All rows, including the corrupt ones, are synthetic.

The data is skewed: a third of the readings share one cell and date, and a third of the hotel
records share one id.
"""

import math
from datetime import timedelta
from random import Random

from innclime import session
from innclime.schemas import DAY, HOTEL, HOTEL_DAY, READING, WireFormat
from tests.building import START, make_day, hotel, make_message, make_reading

# Force the large-input code paths on small tables: disable broadcasts and split hot keys.
LARGE_INPUT_CONF = {
    session.SMALL_TABLE_BYTES.key: -1,
    session.ROWS_PER_SALT_BUCKET.key: 3,
    session.ROWS_PER_CHUNK.key: 2,
    session.POINTS_PER_CUBE.key: 4,
    session.LINKS_PER_TASK.key: 5,
}

HEIGHT, WIDTH = 45 / 256, 45 / 128
HOT_PLACE = (46.7312, -30.4189)
HOT_DATE = "2022-12-01"

DATES = ["2022-11-24", "2022-11-29", "2022-11-30", HOT_DATE, "2022-12-02", "2022-12-05"]
EDGE_CASE_DATES = [None, "null", "", "2022-11-31", "2022-12-5", "2022-12-02 "]
PLACES = [
    HOT_PLACE,
    (HOT_PLACE[0] + HEIGHT, HOT_PLACE[1]),
    (HOT_PLACE[0], HOT_PLACE[1] + 4 * WIDTH),
    (10 * HEIGHT, 20 * WIDTH),
    (math.nextafter(10 * HEIGHT, 0), math.nextafter(20 * WIDTH, 0)),
    (-16.5, 179.99),
    (-16.5, -179.98),
    (89.95, 10.0),
    (89.97, -170.0),
    (90.0, 180.0),
    (-90.0, -180.0),
    (0.0, 0.0),
    (-0.0, 5.0),
    (0.0, 5.0),
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "no json",
    "42",
    "null",
    "[{}]",
    "{} {}",
    '{"extra": 1}',
    '{"Id"',
]

# Arrival times that tie, or that are exactly, just under or just over one window apart.
_TICK = timedelta(microseconds=1)
_ARRIVALS = [
    START + timedelta(days=days) + ticks * _TICK
    for days in (0, 0, 1, 4, 10, 10, 11, 20, 21, 35)
    for ticks in (-1, 0, 0, 1)
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from ``seed``."""
    rng = Random(seed)
    archive = _readings(rng, 420)
    redelivered = rng.choices(archive[:12], k=40)
    hotels = _hotels(rng)
    message_hotels = rng.sample(hotels, 14) + [
        hotel(hotel_id, rng.choice(PLACES))
        for hotel_id in (None, 900, 900, 901, 2**63 - 1)
    ]
    tables = {
        "weather_feed": _readings(rng, 200) + redelivered,
        "hotel_feed": hotels,
        "day_feed": _days(),
        "weather_messages": _messages(rng, _readings(rng, 150), READING),
        "hotel_messages": _messages(rng, message_hotels, HOTEL),
        "day_messages": _messages(rng, _days(), DAY),
        "published_messages": _generate_published_messages(rng),
    }
    return {"weather_archive": archive} | {
        name: _to_topic_records(rng, rows) for name, rows in tables.items()
    }


def _readings(rng: Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        coords = rng.choice(PLACES)
        date = rng.choice(3 * DATES + EDGE_CASE_DATES)
        if rng.random() < 1 / 3:
            coords = (HOT_PLACE[0] - rng.randrange(30) / 4000, HOT_PLACE[1])
            date = HOT_DATE
        row = make_reading(coords, date, round(rng.gauss(5, 7), 3))
        if rng.random() < 0.25:
            column = rng.choice(
                ["lat", "lng", "avg_tmpr_c", "avg_tmpr_c", "avg_tmpr_f"]
            )
            row[column] = rng.choice([*EDGE_CASE_NUMBERS, 181.0, -0.0])
        if rng.random() < 0.03:
            row["wthr_day"] = rng.choice([None, "", "1", "xx", "a/b=c"])
        rows.append(row)
    return rows + rng.sample(rows, count // 10)


def _hotels(rng: Random) -> list[dict]:
    ids = [-7, 0, 1, 12, 123, 2**53 + 1, *range(20, 28)]
    rows = [hotel(hotel_id, coords) for hotel_id, coords in zip(ids, PLACES)]
    rows += [hotel(i, (HOT_PLACE[0] - i / 9000, HOT_PLACE[1])) for i in range(30, 42)]
    rows += [
        hotel(
            50 + i, (-16.5 + HEIGHT, (179 + i * WIDTH + 180) % 360 - 180), country="xb"
        )
        for i in range(8)
    ]
    rows += [
        hotel(60 + i, HOT_PLACE, geohash=geohash, city=city)
        for i, (geohash, city) in enumerate(
            [
                (None, None),
                ("", ""),
                ("G263", " town"),
                ("g263 ", "TOWN"),
                ("g26", "Other"),
            ]
        )
    ]
    rows += [
        hotel(
            70,
            HOT_PLACE,
            latitude=None,
            hotel_name='A "quoted" \\ name\nin two lines, 旅館',
        ),
        hotel(71, HOT_PLACE, latitude=math.nan, hotel_name=" inn 30", country=" xa "),
        hotel(71, HOT_PLACE, latitude=math.nan, hotel_name=" inn 30", country=" xa "),
        hotel(
            72,
            HOT_PLACE,
            longitude=200.0,
            hotel_name=None,
            country=None,
            address="x" * 5000,
        ),
        hotel(73, (-45.0, 100.0), country=" "),
        hotel(74, (0.0, 0.0), geohash="null"),
    ]
    return rows + [hotel(1, rng.choice(PLACES[:3])) for _ in range(len(rows) // 2)]


def _days() -> list[dict]:
    rows = [
        make_day(date)
        for date in [*DATES[1:], "2022-12-03", "2023-01-01", *EDGE_CASE_DATES[:4]]
    ]
    rows += [make_day(HOT_DATE), make_day(HOT_DATE, wthr_day="02")]
    return rows + [make_day(DATES[0], msg_key=key) for key in (None, "Dummy", "dummy ")]


def _messages(rng: Random, rows: list[dict], fields: WireFormat) -> list[dict]:
    valid_messages = [make_message(row, fields) for row in rows]
    schema_mismatches = [
        f'{{"{fields[0].name}": true}}',
        f'{{"{fields[-1].name.swapcase()}": null}}',
    ]
    payloads = [
        *MALFORMED_VALUES,
        *schema_mismatches,
        " {\n} ",
        valid_messages[0]["msg_value"][:-1],
    ]
    return valid_messages + [
        {**rng.choice(valid_messages), "msg_value": payload} for payload in payloads
    ]


def _generate_published_messages(rng: Random) -> list[dict]:
    rows = []
    for _ in range(120):
        hotel_id = rng.choice([1, 12, 123, 30, 999, 2**53 + 1, None])
        date = rng.choice([*DATES[:3], None, "2022-11-31"])
        if rng.random() < 1 / 3:
            hotel_id, date = 1, DATES[1]
        celsius = rng.choice([None, 1.5, 1.5, -3.1, 8.0])
        name = rng.choice(["Inn", "Inn", "inn", None])
        key = f"{hotel_id}/{date or 'null'}"
        reading = make_reading(HOT_PLACE, date, celsius, msg_key=key)
        rows.append(reading | hotel(hotel_id, HOT_PLACE, hotel_name=name))
    records = _messages(rng, rows, HOTEL_DAY)
    records += [{**row, "msg_value": None} for row in rng.sample(records, 12)]
    return records + [
        {**records[0], "msg_key": key} for key in ("", "12", "12/", "1/a/2022-12-02")
    ]


def _to_topic_records(rng: Random, rows: list[dict]) -> list[dict]:
    """Add topic metadata. Offsets are non-contiguous and uncorrelated with arrival times."""
    offsets = rng.sample(range(-50, 100 * len(rows)), len(rows))
    return [
        row
        | {
            "msg_id": offset,
            "msg_partition": rng.randrange(8),
            "arrived_at": rng.choice(_ARRIVALS)
            + timedelta(minutes=rng.choice([0, 0, 0, 9])),
        }
        for offset, row in zip(offsets, rows)
    ]
