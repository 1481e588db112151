"""Check the physical plan properties that the jobs rely on for performance at scale."""

import re

import pytest

from innclime.operators.cells import daily_means
from innclime.operators.daily import hotel_day_means
from innclime.plans import archive as archive_jobs
from innclime.plans.matching import join_window_loss
from innclime.plans.published import published_table_view
from innclime.session import tuned
from innclime.sources.archive import Archive
from innclime.sources.folders import materialize
from innclime.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def build_hotel_day_means(spark, data_dir):
    table_names = ("hotel_feed", "day_feed", "weather_archive")
    return hotel_day_means(*(read_table(spark, data_dir, name) for name in table_names))


def test_archive_is_scanned_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(build_hotel_day_means(spark, sample_dir), "formatted")
    (scan,) = [node for node in plan.split("\n\n") if "weather_archive" in node]
    assert (
        "GreaterThanOrEqual(lat,-90.0)" in scan
        and "LessThan(avg_tmpr_c,Infinity)" in scan
    )
    assert "wthr_year" not in scan


def test_readings_are_partially_aggregated_before_shuffle(
    spark, sample_dir, as_if_large, plan_of
):
    plan = plan_of(build_hotel_day_means(spark, sample_dir))
    downstream_plan = plan[: plan.index("FileScan parquet [lng")]
    assert "partial_sum" in downstream_plan[downstream_plan.rindex("Exchange") :]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_partitioning_is_deterministic_across_task_retries(spark, sample_dir, plan_of):
    plan = plan_of(build_hotel_day_means(spark, sample_dir))
    assert not re.search(r"RoundRobin|hashpartitioning\(.*sum_[cf]", plan)


def test_hotel_side_of_join_is_materialized(spark, sample_dir, plan_of):
    assert "hotel_feed" not in plan_of(
        build_hotel_day_means(spark, sample_dir), "formatted"
    )


def test_window_loss_avoids_cross_join_of_hotels_and_days(spark, sample_dir, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop|_lane", plan_of(join_window_loss(spark, sample_dir))
    )


def test_merge_scans_only_partitions_present_in_feed(
    spark, awkward_dir, plan_of, monkeypatch
):
    plans = []

    def explain_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(archive_jobs, "materialize", explain_and_materialize)
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        archive_jobs.archive_merge_feed(spark, awkward_dir)
    (plan,) = plans
    assert re.search(r"PartitionFilters: \[xxhash64\(year", plan)
    assert not re.search(
        r"SortMergeJoin|hashpartitioning\((coalesce\()?wthr_year", plan
    )


def test_dates_are_validated_after_aggregation(spark, sample_dir, plan_of):
    plan = plan_of(daily_means(read_table(spark, sample_dir, "weather_archive")))
    assert plan.rindex("RLIKE") < plan.index("Exchange")


def test_message_json_is_parsed_once(spark, sample_dir, plan_of):
    assert plan_of(published_table_view(spark, sample_dir)).count("from_json") == 1


def test_filter_on_partition_columns_prunes_partitions(
    spark, awkward_dir, folder, plan_of
):
    archive = Archive(folder)
    archive.land(read_table(spark, awkward_dir, "weather_archive"))
    plan = plan_of(archive.read().filter("wthr_day = '01'"))
    assert re.search(r"PartitionFilters: \[.*\(day#\d+ = 01\)", plan)
