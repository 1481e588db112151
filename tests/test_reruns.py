"""Test rerunning stateful batch jobs against the same output directory."""

from datetime import date
from pathlib import Path

import pytest

from innclime.plans.archive import archive_merge_feed, archive_partitioned_table
from innclime.plans.hotel_daily import hotel_daily_publish
from innclime.plans.hotels import hotel_master_merge
from innclime.plans.messages import unique_days_load, weather_topic_load
from innclime.plans.published import published_table_view
from innclime.plans.upkeep import (
    hotel_daily_upsert,
    late_readings_refresh,
    new_days_append,
    new_hotel_backfill,
)
from innclime.schemas import HOTEL
from innclime.sources.archive import Archive
from innclime.sources.outputs import load_table
from tests.building import (
    make_day,
    hotel,
    make_message,
    with_positions,
    make_reading,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows

PLACE = (49.2, -114.2)
FIRST = "2022-12-01"
SECOND = "2022-12-02"


def list_files(folder, pattern):
    files = Path(folder.path).rglob(f"{pattern}/*.parquet")
    return {file for file in files if "_staging" not in file.parts}


def write_small_tables(tmp_path, **extra_tables):
    return write_tables(
        tmp_path,
        hotel_feed=with_positions([hotel(1, PLACE)]),
        day_feed=with_positions([make_day(FIRST)]),
        weather_archive=[
            make_reading(PLACE, FIRST, 2.0),
            make_reading(PLACE, SECOND, 8.0),
        ],
        **extra_tables,
    )


def test_archive_table_adds_new_partitions_without_duplicates(spark, tmp_path, folder):
    data_dir = write_small_tables(tmp_path)
    archive_partitioned_table(spark, data_dir, folder.path, table="filed_weather")
    write_tables(
        tmp_path, weather_archive=[make_reading(PLACE, FIRST, 5.0, wthr_day="1")]
    )
    archive_partitioned_table(spark, data_dir, folder.path, table="filed_weather")
    counts = spark.sql("select day, count(*) from filed_weather group by day").collect()
    assert dict(counts) == {"01": 1, "02": 1, "1": 1}


@pytest.mark.parametrize(
    "job", [archive_partitioned_table, archive_merge_feed, weather_topic_load]
)
def test_new_rows_for_existing_day_are_loaded_exactly_once(
    spark, tmp_path, folder, job
):
    def run_and_collect_temperatures():
        result = job(spark, data_dir, folder.path)
        stored_df = (
            result if job is weather_topic_load else Archive(folder / "archive").read()
        )
        return sorted(row.avg_tmpr_c for row in stored_df.collect())

    data_dir = write_small_tables(
        tmp_path, weather_feed=with_positions([make_reading(PLACE, None, 99.0)])
    )
    feed_temperatures = [99.0] if job is archive_merge_feed else []
    assert run_and_collect_temperatures() == [2.0, 8.0, *feed_temperatures]
    new_readings = [
        make_reading(PLACE, FIRST, 2.0),
        make_reading(PLACE, FIRST, 3.0),
        make_reading(PLACE, None, 4.0),
    ]
    write_tables(tmp_path, weather_archive=new_readings)
    assert (
        run_and_collect_temperatures()
        == run_and_collect_temperatures()
        == [2.0, 2.0, 3.0, 4.0, 8.0, *feed_temperatures]
    )


def test_feed_merge_is_idempotent(spark, tmp_path, folder):
    feed = [
        make_reading(PLACE, FIRST, 2.0),
        make_reading(PLACE, SECOND, 9.0),
        make_reading(PLACE, SECOND, 9.0),
    ]
    data_dir = write_small_tables(tmp_path, weather_feed=with_positions(feed))
    first_run_df = archive_merge_feed(spark, data_dir, folder.path)
    assert sorted(row[2:] for row in first_run_df.collect()) == [
        ("01", 1, 1, 0, 1),
        ("02", 1, 2, 1, 2),
    ]
    files = list_files(folder, "day=*")
    rerun_df = archive_merge_feed(spark, data_dir, folder.path)
    assert sorted(row[2:] for row in rerun_df.collect()) == [
        ("01", 1, 1, 0, 1),
        ("02", 2, 2, 0, 2),
    ]
    assert list_files(folder, "day=*") == files
    assert len(list_files(folder, "day=01")) == 1


def test_hotel_merge_is_idempotent(spark, awkward_dir, folder):
    hotel_master_merge(spark, awkward_dir, folder.path)
    first_run_rows = collect_rows(load_table(folder / "hotels"))
    rerun_df = hotel_master_merge(spark, awkward_dir, folder.path)
    assert {row.action for row in rerun_df.collect()} == {"same", "keep"}
    assert_same_rows(collect_rows(load_table(folder / "hotels")), first_run_rows)


def test_daily_means_upsert_is_idempotent(spark, sample_dir, folder):
    first_run_rows = collect_rows(
        hotel_daily_upsert(spark, sample_dir, folder.path)["msg_key", "avg_tmpr_c"]
    )
    rerun_df = hotel_daily_upsert(spark, sample_dir, folder.path)
    assert rerun_df.filter("action = 'insert'").isEmpty()
    assert_same_rows(
        collect_rows(rerun_df["msg_key", "previous_tmpr_c"]), first_run_rows
    )
    assert_same_rows(collect_rows(rerun_df["msg_key", "avg_tmpr_c"]), first_run_rows)


def test_refresh_counts_each_message_once_without_rereading_archive(
    spark, tmp_path, folder
):
    data_dir = write_small_tables(
        tmp_path, weather_feed=with_positions([make_reading(PLACE, FIRST, 4.0)], 50)
    )
    assert late_readings_refresh(spark, data_dir, folder.path).collect() == [
        (1, FIRST, 1, 2.0, 2, 3.0)
    ]
    assert late_readings_refresh(spark, data_dir, folder.path).collect() == []
    write_tables(
        tmp_path,
        weather_archive=[make_reading(PLACE, FIRST, 1000.0)],
        weather_feed=with_positions([make_reading(PLACE, FIRST, 9.0)], 7),
    )
    assert late_readings_refresh(spark, data_dir, folder.path).collect() == [
        (1, FIRST, 2, 3.0, 3, 5.0)
    ]


def test_backfill_appends_each_hotel_once(spark, tmp_path, folder):
    data_dir = write_small_tables(tmp_path)
    for hotel_id, expected in ((2, [2]), (2, [2]), (3, [2, 3])):
        messages = with_positions(
            [make_message(hotel(hotel_id, PLACE), HOTEL)], len(expected)
        )
        write_tables(tmp_path, hotel_messages=messages)
        result = new_hotel_backfill(spark, data_dir, folder.path)
        assert sorted(row.hotel_id for row in result.collect()) == expected


def test_append_adds_missing_dates_without_rewriting_partitions(
    spark, tmp_path, folder
):
    data_dir = write_small_tables(tmp_path)
    new_days_append(spark, data_dir, folder.path)
    first_run_files = list_files(folder, f"wthr_date={FIRST}")
    write_tables(tmp_path, day_feed=with_positions([make_day(SECOND)], 2))
    assert sorted(new_days_append(spark, data_dir, folder.path).collect()) == [
        (1, date(2022, 12, 1), 1, 2.0),
        (1, date(2022, 12, 2), 1, 8.0),
    ]
    assert list_files(folder, f"wthr_date={FIRST}") == first_run_files


def test_days_load_rerun_adds_only_new_days(spark, tmp_path, folder):
    data_dir = write_small_tables(tmp_path)
    unique_days_load(spark, data_dir, folder.path)
    write_tables(tmp_path, weather_archive=[make_reading(PLACE, None, 5.0)])
    loaded_df = unique_days_load(spark, data_dir, folder.path).select(
        "wthr_date", "n_loaded"
    )
    assert dict(loaded_df.collect()) == {FIRST: 3, SECOND: 3, None: 3}


def test_republishing_supersedes_earlier_records(spark, tmp_path, folder):
    data_dir = write_small_tables(tmp_path)
    hotel_daily_publish(spark, data_dir, folder.path)
    write_tables(tmp_path, weather_archive=[make_reading(PLACE, FIRST, 4.0)])
    latest_df = hotel_daily_publish(spark, data_dir, folder.path).select(
        "msg_key", "avg_tmpr_c"
    )
    assert latest_df.collect() == [(f"1/{FIRST}", 3.0)]


def test_published_view_is_queryable_with_sql(spark, sample_dir):
    published_df = published_table_view(spark, sample_dir)
    filtered_df = spark.sql(
        "select * from published_hotel_days where wthr_date >= date '2000-01-01'"
    )
    assert 0 < filtered_df.count() == published_df.dropna(subset="wthr_date").count()
