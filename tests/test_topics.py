"""Tests for topic maintenance jobs. The malformed messages are synthetic test data."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from innclime.plans.messages import weather_quarantine_recovery
from innclime.plans.streams import stream_output_retention
from innclime.plans.topics import topic_schema_drift, topic_sql_catalog
from innclime.schemas import DAY
from innclime.sources.archive import Archive
from innclime.sources.folders import Folder
from innclime.sources.outputs import load_table
from innclime.sources.tables import read_table
from innclime.sources.topics import FolderTopic
from tests.building import (
    START,
    make_day,
    make_message,
    with_positions,
    make_reading,
    write_tables,
)
from tests.comparing import collect_rows

INVALID_JSON_OBJECTS = [
    "",
    "null",
    "{",
    "[{},{}]",
    "{},{}",
    "{}]",
    "{} x",
    "{'day':1}",
    '{"day":NaN}',
]


def values(*payloads):
    return with_positions([{"msg_value": payload} for payload in payloads])


def test_schema_drift_reports_every_observed_field_and_type(spark, tmp_path):
    messages = values(
        '{"wthr_date":"x","ye\\u0061r":1,"year":[],"Month":{"day":1},"day":null,"extra":true}',
        '{"wthr_date":"x","year":"1","month":1e999,"day":"1"}',
        None,
        *INVALID_JSON_OBJECTS,
    )
    messages[1]["arrived_at"] += timedelta(seconds=1)
    report = collect_rows(
        topic_schema_drift(spark, write_tables(tmp_path, day_messages=messages))
    )
    assert {row[1:5]: row[6] - row[5] for row in report} == {
        ("wthr_date", "string", "ok", 2): 1_000_000,
        ("year", "array", "mistyped", 1): 0,
        ("year", "string", "ok", 1): 0,
        ("month", "absent", "missing", 1): 0,
        ("month", "number", "mistyped", 1): 0,
        ("Month", "object", "wrong_case", 1): 0,
        ("day", "null", "missing", 1): 0,
        ("day", "string", "ok", 1): 0,
        ("extra", "boolean", "unknown", 1): 0,
        (None, None, "unreadable", len(INVALID_JSON_OBJECTS)): 0,
    }


def test_recovery_is_idempotent_and_keeps_invalid_readings_quarantined(
    spark, tmp_path, folder
):
    recoverable = [
        ' [ {"lat":1.25,"day":"07"} ] ',
        '{"LAT":-2e0,"day":null,"source":{"a":1}}',
    ]
    unrecoverable = [
        '{"lat":1,"Lat":1}',
        '{"lat":"1"}',
        '{"day":7}',
        '{"Lng":181}',
        *INVALID_JSON_OBJECTS,
    ]
    messages = values(*recoverable, *unrecoverable, '{"lat":1}', None)
    data_dir = write_tables(
        tmp_path,
        weather_messages=messages,
        weather_archive=[make_reading((9, 9), None, 1)],
    )
    archive = Archive(folder / "archive")
    archive.land(read_table(spark, data_dir, "weather_archive"))
    statuses = (
        ["bad_field"] * 3
        + ["out_of_range"]
        + ["unreadable"] * len(INVALID_JSON_OBJECTS)
    )
    for _ in range(2):
        result = sorted(
            weather_quarantine_recovery(spark, data_dir, folder.path).collect()
        )
        assert [(row.status, row.lat, row.lng, row.wthr_day) for row in result] == [
            ("recovered", 1.25, 0.0, "07"),
            ("recovered", -2.0, 0.0, None),
            *((status, None, None, None) for status in statuses),
        ]
        assert sorted(row.lat for row in archive.read().collect()) == [-2.0, 1.25, 9.0]
        quarantined_rows = sorted(load_table(folder / "weather_quarantine").collect())
        assert [(row.msg_value, row.status) for row in quarantined_rows] == list(
            zip(unrecoverable, statuses)
        )


def test_views_show_new_records_across_sessions_and_drop_preserves_data(
    spark, tmp_path, folder
):
    data_dir = write_tables(
        tmp_path,
        day_messages=with_positions([make_message(make_day("2022-12-01"), DAY)]),
    )
    for _ in range(2):
        assert (
            topic_sql_catalog(spark, data_dir, folder.path, prefix="seen").count() == 1
        )
    other_session = spark.newSession()
    topic = FolderTopic(folder / "topics" / "days")
    assert other_session.sql("select wthr_day from seen_days").collect() == [("01",)]
    topic.append(
        spark.createDataFrame(
            [(json.dumps({"day": "02"}),), ("{",)], "msg_value string"
        )
    )
    assert sorted(other_session.sql("select wthr_day from seen_days").collect()) == [
        ("01",),
        ("02",),
    ]
    assert dict(other_session.table("seen_output").dtypes)["wthr_date"] == "date"
    other_session.sql("drop view seen_days")
    assert topic.read().count() == 3


def make_record(key, value, seconds):
    return {
        "msg_key": key,
        "msg_value": value,
        "arrived_at": START + timedelta(seconds=seconds),
    }


def test_log_compaction_removes_superseded_records_and_expires_tombstones(
    spark, tmp_path, folder
):
    first_batch = [
        make_record("a", "1", 0),
        make_record("a", None, 0),
        make_record("b", None, 1),
        make_record("c", "1", 71),
    ]
    first_batch.append(make_record("c", "", 2))
    second_batch = [make_record("a", "back", 3), make_record("d", None, 0)]
    for messages, expected in (
        (with_positions(first_batch), [("b", None, 2), ("c", "", 2)]),
        (
            with_positions(second_batch, 10),
            [("a", "back", 3), ("b", None, 3), ("c", "", 3)],
        ),
    ):
        data_dir = write_tables(tmp_path, published_messages=messages)
        stored_df = stream_output_retention(spark, data_dir, folder.path)
        assert (
            sorted(stored_df.select("msg_key", "msg_value", "n_stored").collect())
            == expected
        )
        assert len(list(Path(folder.path).glob("compact_log/topic/batch=*"))) == 1


def test_interrupted_compaction_does_not_restore_deleted_keys(
    spark, tmp_path, folder, monkeypatch
):
    messages = with_positions(
        [make_record("a", "1", 0), make_record("a", None, 0), make_record("b", "1", 99)]
    )
    data_dir = write_tables(tmp_path, published_messages=messages)
    records_df = read_table(spark, data_dir, "published_messages")
    topic = FolderTopic(folder)
    for predicate in ("msg_id = 1", "msg_id > 1"):
        topic.mirror(records_df.filter(predicate))

    def raise_storage_error(*_):
        raise ConnectionError("storage is down")

    monkeypatch.setattr(Folder, "discard", raise_storage_error)
    with pytest.raises(ConnectionError):
        topic.clean()
    assert [row.msg_key for row in topic.read().collect()] == ["b"]
    assert len(topic.log.superseded()) == 2
