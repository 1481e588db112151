"""Test the optimizations that limit shuffle size and per-task memory as the input grows."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from innclime import session
from innclime.operators.joins import fan_out_join
from innclime.operators.proximity import (
    PLACE_COLUMNS,
    POINT_COLUMNS,
    join_within_radius,
)
from innclime.plans import streams
from innclime.plans.archive import cell_day_means
from innclime.plans.hotel_daily import archive_to_hotel_daily
from innclime.sources.tables import read_table, stream_table
from innclime.streaming.hotel_daily import HotelDailyJob
from tests.building import (
    START,
    make_day,
    hotel,
    with_positions,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql

TOWN, DATE = (49.2, -114.2), "2022-12-01"
FEED_TABLES = ("hotel_feed", "day_feed", "weather_feed")


@pytest.fixture
def at_each_write(monkeypatch):
    """Run a callback on the DataFrame just before each Parquet write and collect the results."""

    def install_hook(callback):
        results = []
        original_write = DataFrameWriter.parquet

        def record_and_write(writer, *args, **options):
            results.append(callback(writer._df))
            original_write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        return results

    return install_hook


def write_single_match_tables(tmp_path):
    return write_tables(
        tmp_path,
        hotel_feed=with_positions([hotel(1, TOWN)]),
        day_feed=with_positions([make_day(DATE)]),
        weather_feed=with_positions([make_reading(TOWN, DATE, 4.0)]),
    )


def run_until_caught_up(spark, data_dir, folder, **options):
    feeds = (stream_table(spark, data_dir, name) for name in FEED_TABLES)
    return HotelDailyJob(folder, *feeds, **options).catch_up()


def test_replay_does_not_read_previous_output(spark, tmp_path, folder, at_each_write):
    data_dir = write_single_match_tables(tmp_path)
    old_files = set(run_until_caught_up(spark, data_dir, folder).result().inputFiles())
    files_read = at_each_write(lambda df: df.inputFiles())
    replay = run_until_caught_up(spark, data_dir, folder, reset=True)
    assert (
        old_files
        and files_read
        and all(old_files.isdisjoint(files) for files in files_read)
    )
    assert replay.table.read().select("run_number", "n").collect() == [(2, 1)]


def test_names_persist_after_state_expiry_and_totals_scan_prunes_columns(
    spark, tmp_path, folder, capsys
):
    job = run_until_caught_up(
        spark,
        write_single_match_tables(tmp_path),
        folder,
        forget_after=timedelta(days=1),
    )
    late_arrival = {"arrived_at": START + timedelta(days=60)}
    write_tables(
        tmp_path,
        hotel_feed=with_positions(
            [hotel(1, TOWN, hotel_name="Renamed", **late_arrival)] * 3, 2
        ),
        day_feed=with_positions([make_day(DATE, wthr_day="1", **late_arrival)], 2),
        weather_feed=with_positions([make_reading(TOWN, DATE, 8.0, **late_arrival)], 2),
    )
    with session.tuned(spark, {session.ROWS_PER_SALT_BUCKET.key: 2}):
        result = (
            job.catch_up().result().select("hotel_name", "wthr_day", "n", "avg_tmpr_c")
        )
    assert result.collect() == [("Inn 1", "01", 4, 7.0)]
    job.table.read().select("wthr_date", "n", "sum_c").explain("formatted")
    plan = capsys.readouterr().out
    assert "sum_c" in plan and "address" not in plan


def test_restart_does_not_copy_hotel_attributes_or_broadcast_counts(
    spark, tmp_path, folder, capsys
):
    comparison_df = streams.hotel_daily_restart(
        spark, write_single_match_tables(tmp_path), folder.path
    )
    assert comparison_df.collect() == [(1, DATE, 1, 1, 4.0)]
    schemas = [
        pq.read_schema(file.removeprefix("file://"))
        for file in comparison_df.inputFiles()
    ]
    assert schemas and not any("address" in schema.names for schema in schemas)
    comparison_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_radius_join_keeps_each_place_in_one_partition(spark):
    places = spark.createDataFrame(
        [(49 + i / 50, 8.0) for i in range(10)], PLACE_COLUMNS
    )
    grid = [(48.9 + i / 25, 7.8 + j / 25) for i in range(10) for j in range(10)]
    joined_df = join_within_radius(
        places, spark.createDataFrame(grid, POINT_COLUMNS), 20
    )
    place_partitions = joined_df.select("latitude", F.spark_partition_id()).collect()
    assert len(place_partitions) > 100 and len(set(place_partitions)) == 10


def test_fan_out_join_shuffles_each_side_once(spark, as_if_large, capsys):
    left, right = (
        spark.range(20).selectExpr(f"id as {name}", "id % 10 as key") for name in "ab"
    )
    fan_out_join(left, right, ["key"], ["a"]).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_cell_day_means_uses_more_input_splits_and_restores_config(
    spark, sample_dir, at_each_write
):
    def count_splits(_=None):
        return read_table(spark, sample_dir, "weather_archive").rdd.getNumPartitions()

    overrides = {
        session.BYTES_PER_TASK.key: 8 << 10,
        "spark.sql.files.maxPartitionBytes": "1g",
    }
    split_counts = at_each_write(count_splits)
    with session.tuned(spark, overrides):
        conf_before = spark.conf.getAll
        assert_matches_reference_sql(
            cell_day_means(spark, sample_dir), "cell_day_means", sample_dir
        )
        assert split_counts[-1] > count_splits() and spark.conf.getAll == conf_before


def test_write_parallelism_scales_with_hotel_day_count(spark, tmp_path, folder):
    hotels = with_positions([hotel(hotel_id, TOWN) for hotel_id in range(120)])
    days = with_positions([make_day(f"2022-12-{day}") for day in range(10, 20)])
    data_dir = write_tables(tmp_path, hotel_feed=hotels, day_feed=days)
    with session.tuned(spark, {session.ROWS_PER_TASK.key: 100}):
        table_dir = Path(
            run_until_caught_up(spark, data_dir, folder).table.log.folder.path
        )
    row_counts = [
        pq.read_metadata(file).num_rows for file in table_dir.rglob("part-*.parquet")
    ]
    assert sum(row_counts) == 1200 and max(row_counts) <= 200


def test_pipeline_writes_readings_without_sorting_and_aggregates_in_small_splits(
    spark, sample_dir, at_each_write
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    split_size_key = "spark.sql.files.maxPartitionBytes"
    new_session = spark.newSession()
    new_session.conf.unset(max_writers_key)
    writes = at_each_write(lambda df: (set(df.columns), new_session.conf.getAll))
    result = archive_to_hotel_daily(new_session, sample_dir)
    assert_matches_reference_sql(result, "archive_to_hotel_daily", sample_dir)
    (decode_conf,) = [
        conf for columns, conf in writes if {"destination", "lat"} <= columns
    ]
    publish_conf = writes[-2][1]
    assert int(decode_conf.get(max_writers_key, 0)) > 3
    assert publish_conf.get(split_size_key) == str(session.BYTES_PER_TASK.default)
