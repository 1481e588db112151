"""Test message encoding, decoding and quarantine. All corrupted messages are synthetic."""

import json
import math
from pathlib import Path
from random import Random

import pytest

from innclime.operators.decode import (
    decode,
    decode_hotels,
    decode_readings,
    encode_readings,
)
from innclime.plans.messages import day_decode, weather_decode
from innclime.schemas import HOTEL, READING, READING_COLUMNS, ddl_of
from tests.building import with_positions, write_tables


def make_messages_df(spark, values):
    return spark.createDataFrame(
        list(enumerate(values)), "msg_id bigint, msg_value string"
    )


def collect_statuses(decoded):
    return [row.status for row in decoded.orderBy("msg_id").collect()]


def test_flags_malformed_messages(spark):
    values = [
        *("", " ", "null", "42", "[{}]", "{} {}", "{} x", "{", '{"Id":1,}', "{'Id':1}"),
        *(
            '{"id":1}',
            '{"Id":1,"source":null}',
            '{"Id":"1"}',
            '{"Id":1.0}',
            '{"Id":01}',
        ),
        *('{"Id":9223372036854775808}', '{"Name":5}', '{"Name":{}}', '{"Name":"a\nb"}'),
        *(
            '{"Latitude":NaN}',
            '{"Latitude":"1.5"}',
            '{"Latitude":true}',
            '{"Name":"\\x"}',
        ),
    ]
    assert collect_statuses(decode_hotels(make_messages_df(spark, values))) == [
        "malformed"
    ] * len(values)


def test_accepts_well_formed_messages(spark):
    values = [
        "{}",
        ' {\t"Id" : null }\n',
        '{"\\u0049d":-9223372036854775808}',
        '{"Latitude":-1E2}',
    ]
    values.append(json.dumps({"Address": '"\\\n é' * 200_000}))
    assert collect_statuses(decode_hotels(make_messages_df(spark, values))) == [
        "ok"
    ] * len(values)


def test_rejects_long_message_with_malformed_ending_without_hanging(spark):
    long_text = "plain " * 50_000 + '\n"' * 50_000
    fields = {
        field.name: long_text if field.type == "string" else 10**15 for field in HOTEL
    }
    valid_json = json.dumps(fields, separators=(",", ":"))
    values = [valid_json, valid_json[:-1], valid_json + "x", "{" + " " * 500_000 + "x"]
    assert (
        collect_statuses(decode_hotels(make_messages_df(spark, values)))
        == ["ok"] + ["malformed"] * 3
    )


@pytest.mark.parametrize(
    "intact",
    [
        '{"Id":120, "Name":"a\\"b\\u00e9","City":null,"Latitude":-10.5e1,"Longitude":0}',
        '{"Id":120,"Name":"a\\"b\\u00e9","Country":"","City":null,"Address":"1",'
        '"Latitude":-10.5e1,"Longitude":0,"GeoHash":"s000"}',
    ],
    ids=["any layout", "usual layout"],
)
def test_fuzzed_message_statuses_match_strict_parser(spark, intact):
    types = {"bigint": (int,), "double": (int, float), "string": (str,)}
    allowed_types = {field.name: (*types[field.type], type(None)) for field in HOTEL}

    def get_expected_status(text):
        try:
            fields = json.loads(text).items()
        except (ValueError, AttributeError):
            return "malformed"
        return (
            "ok"
            if all(type(v) in allowed_types.get(k, ()) for k, v in fields)
            else "malformed"
        )

    rng = Random(0)
    values = []
    for _ in range(3000):
        offset = rng.randrange(len(intact))
        patch = "".join(rng.choices('{}[]":,\\ 0.-eu\t', k=rng.randrange(3)))
        values.append(intact[:offset] + patch + intact[offset + rng.randrange(3) :])
    assert collect_statuses(decode_hotels(make_messages_df(spark, values))) == [
        get_expected_status(text) for text in values
    ]


def test_unselected_fields_are_still_validated(spark):
    values = ['{"Id":99999999999999999999}', '{"City":1}', '{"Name":"kept"}']
    decoded = decode(make_messages_df(spark, values), HOTEL, ["hotel_name"])
    assert collect_statuses(decoded) == ["malformed", "malformed", "ok"]


def test_missing_numeric_fields_default_to_zero(spark):
    values = ['{"lat":1.5,"avg_tmpr_c":null}', '{"lat":91}', None]
    decoded = decode_readings(make_messages_df(spark, values)).orderBy("msg_id")
    assert decoded.select("status", "lat", "avg_tmpr_c", "n_defaulted").collect() == [
        ("ok", 1.5, 0.0, 3),
        ("out_of_range", 91.0, 0.0, 3),
        ("empty", None, None, None),
    ]


def test_readings_round_trip_losslessly(spark):
    rng = Random(0)
    numbers = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, 2e23, None]
    texts = ["", ' "\\/\n\x00', "é旅😀", None]
    rows = [
        (*rng.choices([*numbers, rng.random()], k=4), *rng.choices(texts, k=4))
        for _ in range(200)
    ]
    records = encode_readings(spark.createDataFrame(rows, ddl_of(READING)))
    assert decode(records, READING).select(*READING_COLUMNS).collect() == rows


def test_nulls_and_non_finite_numbers_are_encoded_as_null(spark):
    row = (math.nan, math.inf, -math.inf, None, None, "2022", "11", "08")
    record = encode_readings(spark.createDataFrame([row], ddl_of(READING))).first()
    null_fields = dict.fromkeys(["lng", "lat", "avg_tmpr_f", "avg_tmpr_c", "wthr_date"])
    assert json.loads(record.msg_value) == {
        **null_fields,
        "year": "2022",
        "month": "11",
        "day": "08",
    }
    assert record.msg_partition == 0


def test_invalid_messages_are_quarantined_with_raw_payload(spark, tmp_path):
    values = ["{}", "broken", '{"lng":181}', None]
    data_dir = write_tables(
        tmp_path, weather_messages=with_positions([{"msg_value": v} for v in values])
    )
    weather_decode(spark, data_dir, str(tmp_path / "out"))
    output_dir = tmp_path / "out" / "decoded_weather" / "version=1"
    quarantine_df = spark.read.parquet(str(output_dir / "destination=quarantine"))
    assert sorted(quarantine_df.select("status", "msg_value").collect()) == [
        ("malformed", "broken"),
        ("out_of_range", '{"lng":181}'),
    ]
    assert spark.read.parquet(str(output_dir / "destination=accepted")).count() == 1


def test_day_messages_with_invalid_keys_are_quarantined(spark, tmp_path):
    records = with_positions(
        [{"msg_key": key, "msg_value": "{}"} for key in ("dummy", "Dummy", None)]
    )
    day_decode(
        spark, write_tables(tmp_path, day_messages=records), str(tmp_path / "out")
    )
    quarantine_dir = (
        tmp_path / "out" / "decoded_days" / "version=1" / "destination=quarantine"
    )
    assert sorted(
        row.msg_id for row in spark.read.parquet(str(quarantine_dir)).collect()
    ) == [2, 3]


def test_strict_mode_fails_on_invalid_message_without_writing_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, weather_messages=with_positions([{"msg_value": "{}"}, {}])
    )
    assert weather_decode(spark, data_dir, strict=True).count() == 2

    write_tables(
        tmp_path, weather_messages=with_positions([{"msg_value": "broken"}], first=7)
    )
    with pytest.raises(Exception, match="Message 7 is malformed"):
        weather_decode(spark, data_dir, str(tmp_path / "out"), strict=True)
    assert not list(Path(tmp_path, "out").glob("*/version=*"))
