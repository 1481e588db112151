"""Test hotel daily temperatures on small, hand-computed scenarios in batch and streaming modes."""

import json
from datetime import timedelta

import pytest

from innclime.operators.daily import IncompleteOutputError, verify_complete
from innclime.plans.hotel_daily import hotel_daily_publish, hotel_daily_temperature
from innclime.plans.streams import hotel_daily_stream
from innclime.schemas import DAY, HOTEL, HOTEL_DAY, READING
from innclime.sources.archive import Archive
from innclime.sources.outputs import load_table
from innclime.sources.tables import read_table
from tests.building import (
    START,
    make_day,
    hotel,
    make_message,
    with_positions,
    make_reading,
    write_tables,
)
from tests.comparing import assert_same_rows, query

WEST = (49.2, -114.2)
EAST = (55.45, 37.37)
REMOTE = (50.0, 85.0)
SUMMER, AUTUMN = "2019-08-04", "2019-10-30"

parametrize_batch_and_streaming = pytest.mark.parametrize(
    "job", [hotel_daily_temperature, hotel_daily_stream]
)


def write_scenario_tables(tmp_path, hotels, days, readings):
    return write_tables(
        tmp_path,
        hotel_feed=with_positions(hotels),
        day_feed=with_positions(days),
        weather_archive=readings,
        hotel_messages=with_positions([make_message(row, HOTEL) for row in hotels]),
        day_messages=with_positions([make_message(row, DAY) for row in days]),
        weather_messages=with_positions(
            [make_message(row, READING) for row in readings]
        ),
    )


def collect_means(result):
    return {
        (row.hotel_id, row.wthr_date): (row.avg_tmpr_c, row.n)
        for row in result.collect()
    }


def make_readings(location, date, *temperatures):
    return [make_reading(location, date, celsius) for celsius in temperatures]


@parametrize_batch_and_streaming
def test_daily_means_include_hotels_without_readings(spark, tmp_path, job):
    data_dir = write_scenario_tables(
        tmp_path,
        [hotel(123, WEST), hotel(1234, EAST), hotel(12345, REMOTE)],
        [make_day(SUMMER), make_day(AUTUMN)],
        make_readings(WEST, SUMMER, 13, 17, 6)
        + make_readings(WEST, AUTUMN, 2, 4)
        + make_readings(EAST, SUMMER, 10, 20, 10, 10, 5, 5, 10)
        + make_readings(EAST, AUTUMN, 8, 2)
        + make_readings((24.0, 138.0), "2019-12-30", 24),
    )
    result = job(spark, data_dir)
    assert collect_means(result) == {
        (123, SUMMER): (12, 3),
        (123, AUTUMN): (3, 2),
        (1234, SUMMER): (10, 7),
        (1234, AUTUMN): (5, 2),
        (12345, SUMMER): (None, 0),
        (12345, AUTUMN): (None, 0),
    }
    assert result.filter("n = 3").first().avg_tmpr_f == pytest.approx(53.598272138)


@parametrize_batch_and_streaming
def test_ignores_readings_from_other_cells_and_unlisted_dates(spark, tmp_path, job):
    first_date = "2019-07-20"
    second_date = "2019-07-22"
    data_dir = write_scenario_tables(
        tmp_path,
        [hotel(123, WEST), hotel(1234, EAST)],
        [make_day(first_date), make_day(second_date)],
        [
            make_reading(WEST, first_date, 20),
            make_reading(WEST, second_date, 21.4),
            make_reading(EAST, second_date, 30),
            make_reading((50.0, -114.2), first_date, 21),
            make_reading((31.0, 28.0), second_date, 24),
            make_reading(WEST, "2020-08-24", 31),
        ],
    )
    assert collect_means(job(spark, data_dir)) == {
        (123, first_date): (20, 1),
        (123, second_date): (21.4, 1),
        (1234, first_date): (None, 0),
        (1234, second_date): (30, 1),
    }


@parametrize_batch_and_streaming
def test_counts_duplicates_and_aggregates_cells_by_hotel_id(spark, tmp_path, job):
    data_dir = write_scenario_tables(
        tmp_path,
        [
            hotel(1, WEST),
            hotel(1, WEST),
            hotel(2, WEST),
            hotel(2, EAST, hotel_name="Moved"),
        ],
        [make_day(SUMMER), make_day(None)],
        make_readings(WEST, SUMMER, 13, 13, 17, 6)
        + make_readings(EAST, SUMMER, 1)
        + make_readings(EAST, None, 7),
    )
    result = job(spark, data_dir)
    assert collect_means(result) == {
        (1, SUMMER): (12.25, 8),
        (1, None): (None, 0),
        (2, SUMMER): (10, 5),
        (2, None): (7, 1),
    }
    assert {row.hotel_name for row in result.collect()} == {"Inn 1", "Inn 2"}


def test_stream_join_window_is_ten_days_inclusive(spark, tmp_path):
    window = timedelta(days=10)
    one_ms = timedelta(milliseconds=1)
    lags = {1: -window - one_ms, 2: -window, 4: window, 8: window + one_ms}
    data_dir = write_scenario_tables(
        tmp_path,
        [hotel(1, WEST), hotel(2, WEST, arrived_at=START + window + one_ms)],
        [make_day(SUMMER)],
        [
            make_reading(WEST, SUMMER, c, arrived_at=START + lag)
            for c, lag in lags.items()
        ],
    )
    assert collect_means(hotel_daily_stream(spark, data_dir)) == {(1, SUMMER): (3, 2)}


def test_skips_null_temperatures_unless_missing_as_zero(spark, tmp_path):
    data_dir = write_scenario_tables(
        tmp_path,
        [hotel(1, WEST)],
        [make_day(SUMMER)],
        make_readings(WEST, SUMMER, 10, None),
    )
    assert collect_means(hotel_daily_temperature(spark, data_dir)) == {
        (1, SUMMER): (10, 1)
    }
    zero_filled_df = hotel_daily_temperature(spark, data_dir, missing_as_zero=True)
    assert collect_means(zero_filled_df) == {(1, SUMMER): (5, 2)}


def test_long_geohash_matches_only_when_recomputed_and_rerun_overwrites(
    spark, tmp_path, folder
):
    hotels = [hotel(1, WEST, geohash="c2wz0")]
    data_dir = write_scenario_tables(
        tmp_path, hotels, [make_day(SUMMER)], make_readings(WEST, SUMMER, 10)
    )
    assert collect_means(hotel_daily_temperature(spark, data_dir, folder.path)) == {
        (1, SUMMER): (None, 0)
    }
    hotel_daily_temperature(spark, data_dir, folder.path, recompute_geohash=True)
    assert load_table(folder / "hotel_daily").select("avg_tmpr_c", "n").collect() == [
        (10, 1)
    ]


def test_reads_archive_partitioned_by_day(spark, tmp_path, folder):
    unpartitioned_dir = write_scenario_tables(
        tmp_path, [], [], make_readings(WEST, SUMMER, 10, 20)
    )
    readings_df = read_table(spark, unpartitioned_dir, "weather_archive")
    Archive(folder / "weather_archive.parquet").land(readings_df)
    partitioned_df = read_table(spark, folder.path, "weather_archive")
    assert partitioned_df.dtypes == readings_df.dtypes
    assert sorted(partitioned_df.collect()) == sorted(readings_df.collect())


def test_published_values_match_message_schema(spark, awkward_dir):
    records = hotel_daily_publish(spark, awkward_dir).collect()
    values = [json.loads(record.msg_value) for record in records]
    assert {tuple(value) for value in values} == {
        tuple(field.name for field in HOTEL_DAY)
    }
    projected_fields = ("Id", "Name", "avg_tmpr_f", "avg_tmpr_c")
    assert [record[2:] for record in records] == [
        tuple(v[name] for name in projected_fields) for v in values
    ]

    expected = query(
        awkward_dir,
        """
        SELECT hotel_id || '/' || d.text, hotel_id, hotel_name, country, city, address,
               if(isfinite(latitude), latitude, NULL), longitude, geohash,
               avg(f), avg(c), d.wthr_date, d.wthr_year, d.wthr_month, d.wthr_day
        FROM hotels CROSS JOIN (
            SELECT *, coalesce(wthr_date, 'null') AS text FROM day_records
            QUALIFY row_number() OVER (PARTITION BY text ORDER BY msg_id) = 1
        ) d LEFT JOIN archive w ON cell = geohash AND coalesce(w.wthr_date, 'null') = d.text
        GROUP BY ALL
        """,
    )
    assert_same_rows(
        [(r.msg_key, *v.values()) for r, v in zip(records, values)], expected
    )


@pytest.mark.parametrize("published", [[(1, "a")], [(1, "a"), (1, "a")]])
def test_verify_complete_rejects_missing_and_duplicate_keys(spark, published):
    complete_df = spark.createDataFrame(
        [(1, "a"), (1, None)], "hotel_id bigint, wthr_date string"
    )
    verify_complete(complete_df, complete_df, complete_df)
    with pytest.raises(IncompleteOutputError):
        verify_complete(
            spark.createDataFrame(published, complete_df.schema),
            complete_df,
            complete_df,
        )
