"""Test that jobs which derive values from the entire dataset handle empty input."""

import pytest

from innclime.plans import (
    archive,
    hotels,
    learning,
    published,
    sketches,
    spatial,
    streams,
    upkeep,
)
from tests.building import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "job",
    [
        archive.archive_partitioned_table,
        hotels.hotel_identity_groups,
        learning.cell_temperature_imputation,
        learning.hotel_climate_clusters,
        learning.next_day_forecast,
        spatial.hotel_nearest_point,
        streams.hotel_daily_stream,
        streams.stream_eager_changelog,
        upkeep.new_days_append,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_empty_topic_passes_count_audit(spark, empty_dir):
    assert published.published_count_audit(spark, empty_dir).collect() == [
        (*[0] * 11, True)
    ]


def test_empty_archive_returns_grand_total_row(spark, empty_dir):
    assert sketches.approx_points_per_day(spark, empty_dir).collect() == [
        ("all", None, 0, 0, 0)
    ]
