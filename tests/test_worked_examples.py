"""Check job results and written outputs against hand-computed rows for a small synthetic dataset.

Hotel 1 is in geohash cell s000, the only hotel cell with weather readings, and is resent with a new
name after eleven days. Hotel 2 is 28 km away, in the adjacent cell to the north.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest

from innclime.plans.catalog import get_jobs
from innclime.schemas import HOTEL, HOTEL_DAY
from innclime.sources.folders import Folder
from innclime.sources.outputs import load_table
from innclime.sources.topics import FolderTopic
from tests.building import (
    START,
    make_day,
    hotel,
    make_message,
    with_positions,
    make_reading,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows

HERE = (0.05, 0.05)
NORTH = (0.3, 0.05)
FAR = (57.65, 10.41)
NOWHERE = (91.0, 0.0)
D1, D2, D3, D4 = (date(2022, 12, n) for n in (1, 2, 3, 4))
T1, T2, T3, T4 = (str(day) for day in (D1, D2, D3, D4))
DAY_US = 86_400_000_000
START_US = int(START.timestamp()) * 1_000_000


def arrival_after(days: int) -> dict:
    return {"arrived_at": START + timedelta(days=days)}


def make_published_message(hotel_id: int, celsius: float | None, **overrides) -> dict:
    record = make_message(
        {**hotel(hotel_id, HERE), **make_reading(HERE, T1, celsius)}, HOTEL_DAY
    )
    return {**record, "msg_key": f"{hotel_id}/{T1}", **overrides}


INPUT_TABLES = {
    "hotel_feed": with_positions(
        [
            hotel(1, HERE),
            hotel(2, NORTH),
            hotel(1, FAR, hotel_name="New", geohash="s000", **arrival_after(11)),
        ]
    ),
    "hotel_messages": with_positions(
        [make_message(hotel(1, HERE), HOTEL), {"msg_value": "{"}, {}]
    ),
    "day_feed": with_positions(
        [make_day(T1), make_day(T2), make_day(T3), make_day(T4, msg_key="other")]
    ),
    "weather_archive": [
        *(
            make_reading(HERE, T1, celsius)
            for celsius in (2.0, 2.0, 4.0, 4.0, 18.0, None)
        ),
        make_reading(HERE, T3, 10.0),
        make_reading(HERE, T4, 12.0, wthr_day="4"),
        make_reading(NOWHERE, T1, 5.0),
        make_reading(FAR, T1, 7.0),
    ],
    "weather_feed": with_positions(
        [
            make_reading(HERE, T1, 4.0),
            make_reading(HERE, T1, 8.0, avg_tmpr_f=None, **arrival_after(2)),
            make_reading(NOWHERE, T1, None),
        ]
    ),
    "published_messages": with_positions(
        [
            *(
                make_published_message(1, None),
                make_published_message(1, 4.0),
                make_published_message(1, 6.0, **arrival_after(1)),
            ),
            *(
                make_published_message(2, 3.0),
                make_published_message(2, None, msg_value=None),
                make_published_message(9, 1.0),
            ),
        ]
    ),
}

MATCHES = [(1, 1, 0), (1, 2, 2 * DAY_US), (3, 2, -9 * DAY_US)]
EXPECTED = {
    "archive_deduplicate": (
        "avg_tmpr_c n_copies n_versions",
        [(2.0, 2, 4), (4.0, 2, 4), (18.0, 1, 4), (None, 1, 4)]
        + [(celsius, 1, 1) for celsius in (10.0, 12.0, 5.0, 7.0)],
    ),
    "archive_quality_profile": (
        "wthr_date n_rows n_repeats n_no_c n_bad_coordinates n_misfiled n_cells",
        [(T1, 8, 2, 1, 1, 0, 2), (T3, 1, 0, 0, 0, 0, 1), (T4, 1, 0, 0, 0, 1, 1)],
    ),
    "archive_to_hotel_daily": (
        "hotel_id calendar_date avg_tmpr_c n",
        [(1, D1, 5.0, 6), (1, D3, 10.0, 1), (1, D4, 12.0, 1)],
    ),
    "cell_day_means": (
        "cell wthr_date n_rows n n_points max_tmpr_c avg_tmpr_c",
        [
            ("s000", T1, 6, 5, 1, 18.0, 6.0),
            ("s000", T3, 1, 1, 1, 10.0, 10.0),
            ("s000", T4, 1, 1, 1, 12.0, 12.0),
            ("u4pr", T1, 1, 1, 1, 7.0, 7.0),
        ],
    ),
    "cell_gap_spreading": (
        "hotel_id hops wthr_date avg_tmpr_c",
        [
            (i, i - 1, *mean)
            for i in (1, 2)
            for mean in ((D1, 6.0), (D3, 10.0), (D4, 12.0))
        ],
    ),
    "cell_temperature_trend": ("*", [("s000", 3, D1, 2.0, 6.0, 0.0)]),
    "city_temperature_rollup": (
        "*",
        [
            (*rollup_key, *daily_stats)
            for rollup_key in (
                ("city", "xa", "town"),
                ("country", "xa", None),
                ("world", None, None),
            )
            for daily_stats in ((D1, 2, 1, 6.0), (D2, 2, 0, None), (D3, 2, 1, 10.0))
        ],
    ),
    "date_parts_check": (
        "calendar_date split_day status n_rows",
        [(D1, "01", "ok", 8), (D3, "03", "ok", 1), (D4, "04", "misfiled", 1)],
    ),
    "hotel_cell_regions": ("*", [("s000", "s000", 1, 2, 2), ("s001", "s000", 1, 2, 2)]),
    "hotel_daily_reset_replay": (
        "*",
        [(f"1/{T1}", 2, 2, 6.0), (f"2/{T1}", 2, 0, None)]
        + [(f"{i}/{date_str}", 2, 0, None) for i in (1, 2) for date_str in (T2, T3)],
    ),
    "hotel_daily_restart": (
        "*",
        [(1, T1, 1, 2, 6.0), (2, T1, 0, 0, None)]
        + [(i, date_str, 0, 0, None) for i in (1, 2) for date_str in (T2, T3)],
    ),
    "hotel_day_readings": (
        "hotel_msg_id day_msg_id weather_msg_id avg_tmpr_c",
        [(h, 1, *weather) for h in (1, 3) for weather in ((1, 4.0), (2, 8.0))]
        + [
            (2, 1, None, None),
            *((h, d, None, None) for h in (1, 2, 3) for d in (2, 3)),
        ],
    ),
    "hotel_day_spine": (
        "hotel_msg_id cell_key hotel_key avg_tmpr_c",
        [
            (msg_id, f"{cell}/{date_str}", f"{hotel_id}/{date_str}", None)
            for msg_id, cell, hotel_id in (
                (1, "s000", 1),
                (2, "s001", 2),
                (3, "s000", 1),
            )
            for date_str in (T1, T2, T3)
        ],
    ),
    "hotel_decode": (
        "msg_id status hotel_name",
        [(1, "ok", "Inn 1"), (2, "malformed", None), (3, "empty", None)],
    ),
    "hotel_finest_cell_temperature": (
        "*",
        [(1, D1, "s0003", 5, 6.0), (1, D2, None, 0, None), (1, D3, "s0003", 1, 10.0)]
        + [(2, D1, "s00", 5, 6.0), (2, D2, None, 0, None), (2, D3, "s00", 1, 10.0)],
    ),
    "hotel_first_attributes": (
        "hotel_name first_msg_id n_records n_variants n_geohashes",
        [("Inn 1", 1, 2, 2, 1), ("Inn 2", 2, 1, 1, 1)],
    ),
    "hotel_gap_interpolation": (
        "*",
        [
            (1, D1, 6.0, "measured"),
            (1, D2, 8.0, "interpolated"),
            (1, D3, 10.0, "measured"),
        ]
        + [(2, day, None, "none") for day in (D1, D2, D3)],
    ),
    "hotel_geohash_audit": (
        "msg_id status repaired_geohash",
        [(1, "ok", "s000"), (2, "ok", "s001"), (3, "wrong_cell", "u4pr")],
    ),
    "hotel_history": (
        "hotel_name version valid_from valid_to",
        [
            ("Inn 1", 1, START_US, START_US + 11 * DAY_US),
            ("New", 2, START_US + 11 * DAY_US, None),
            ("Inn 2", 1, START_US, None),
        ],
    ),
    "hotel_monthly_summary": (
        "*",
        [(1, D1, 3, 2, 8.0, 6.0, 10.0), (2, D1, 3, 0, *[None] * 3)],
    ),
    "hotel_neighbour_cell_fill": (
        "*",
        [(1, D1, "own", 5, 6.0), (1, D2, "none", 0, None), (1, D3, "own", 1, 10.0)]
        + [
            (2, D1, "neighbours", 5, 6.0),
            (2, D2, "none", 0, None),
            (2, D3, "neighbours", 1, 10.0),
        ],
    ),
    "hotel_radius_temperature": (
        "*",
        [(1, D1, 1, 6.0), (1, D3, 1, 10.0), (1, D4, 1, 12.0)],
    ),
    "hotel_reading_interval_join": ("hotel_msg_id weather_msg_id lag_us", MATCHES),
    "hotel_reading_interval_left_join": (
        "hotel_msg_id weather_msg_id lag_us",
        [*MATCHES, (2, None, None)],
    ),
    "hotel_rolling_week": (
        "*",
        [
            (1, D1, 6.0, 1, 6.0, None),
            (1, D3, 10.0, 2, 8.0, None),
            (1, D4, 12.0, 3, 28 / 3, 2.0),
        ],
    ),
    "hotel_weather_gaps": ("*", [(1, D2, D2, 1), (2, D1, D3, 3)]),
    "join_window_loss": ("*", [(1, 3, 0, 4, 2), (2, 3, 0, 0, 0)]),
    "missing_as_zero_effect": ("*", [(1, T1, 6, 1, 5.0, 6.0, -1.0)]),
    "published_compaction": (
        "msg_key msg_id n_superseded",
        [(f"1/{T1}", 3, 2), (f"9/{T1}", 6, 0)],
    ),
    "published_duplicate_check": ("*", [(1, "Inn 1", D1, 3)]),
    "published_hotel_coverage": ("*", [(1, 1, 1, 1.0), (2, 0, 0, None)]),
    "published_missing_keys": (
        "*",
        [(f"2/{T1}", "deleted", 2), (f"9/{T1}", "unexpected", 1)],
    ),
    "published_revisions": (
        "*",
        [(f"1/{T1}", 3, 2, None, 6.0, 2.0, START_US + DAY_US)],
    ),
    "reading_geohash": (
        "*",
        [(1, "s000", f"s000/{T1}"), (2, "s000", f"s000/{T1}"), (3, None, None)],
    ),
    "reading_outliers": ("*", [("s000", T1, *HERE, 18.0, 5, 4.0, 14.0)]),
    "running_mean_trail": ("msg_id n running_tmpr_c", [(1, 1, 4.0), (2, 2, 6.0)]),
    "temperature_unit_repair": (
        "status avg_tmpr_f",
        [("ok", 4 / 0.5556 + 32), ("filled_f", 8 / 0.5556 + 32), ("missing", None)],
    ),
    "unmatched_readings": (
        "*",
        [
            ("s000", "used", 6, 2),
            ("s000", "no_temperature", 1, 1),
            ("s000", "unlisted_date", 1, 1),
            ("u4pr", "no_hotel", 1, 1),
            (None, "no_cell", 1, 1),
        ],
    ),
    "weather_topic_load": (
        "msg_key msg_partition wthr_date",
        [*[(None, 1, T1)] * 8, (None, 3, T3), (None, 4, T4)],
    ),
}
JOB_OPTIONS = {"hotel_daily_restart": {"stop_at": START + timedelta(days=1)}}
# Output tables for jobs that persist their result as is, followed by all jobs that write output.
OUTPUT_TABLES = {
    "archive_deduplicate": "distinct_archive",
    "cell_day_means": "cell_day_means",
    "hotel_history": "hotel_history",
    "published_compaction": "compacted",
}
WRITER_JOBS = {
    *OUTPUT_TABLES,
    *("archive_to_hotel_daily", "hotel_daily_reset_replay", "hotel_daily_restart"),
    *("hotel_decode", "hotel_geohash_audit", "weather_topic_load"),
}


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory) -> Folder:
    return Folder(spark, str(tmp_path_factory.mktemp("out")))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, out):
    data_dir = write_tables(tmp_path_factory.mktemp("world"), **INPUT_TABLES)

    def run_job(job: str) -> list[tuple]:
        options = JOB_OPTIONS.get(job, {}) | (
            {"out_dir": out.path} if job in WRITER_JOBS else {}
        )
        return collect_rows(
            get_jobs()[job](spark, data_dir, **options).select(EXPECTED[job][0].split())
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {job: pool.submit(run_job, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_result_matches_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job][1])


@pytest.mark.usefixtures("results")
class TestWrittenOutputs:
    @pytest.mark.parametrize("job", OUTPUT_TABLES)
    def test_result_is_persisted_to_output_table(self, out, job):
        columns, expected_rows = EXPECTED[job]
        assert_same_rows(
            collect_rows(load_table(out / OUTPUT_TABLES[job]).select(columns.split())),
            expected_rows,
        )

    def test_deduplicated_readings_are_partitioned_by_day(self, out):
        partition_dirs = Path(out.path).glob(
            "distinct_archive/version=1/year=2022/month=12/day=*"
        )
        assert sorted(path.name for path in partition_dirs) == [
            "day=01",
            "day=03",
            "day=4",
        ]

    def test_decoded_hotels_are_accepted_or_quarantined(self, out):
        for folder in (out, out / "run=1"):
            stored_df = load_table(folder / "decoded_hotels")[
                "destination", "hotel_id", "msg_value"
            ]
            assert {("accepted", 1, None), ("quarantine", None, "{")} < set(
                stored_df.collect()
            )

    def test_repaired_hotels_table_has_corrected_geohash(self, out):
        repaired_df = load_table(out / "repaired_hotels").select("msg_id", "geohash")
        assert dict(repaired_df.collect()) == {1: "s000", 2: "s001", 3: "u4pr"}

    def test_weather_topic_contains_flat_json_with_nulls(self, out):
        payloads = [
            json.loads(r.msg_value)
            for r in FolderTopic(out / "weather").read().collect()
        ]
        null_reading = {
            "lng": 0.05,
            "lat": 0.05,
            "avg_tmpr_f": None,
            "avg_tmpr_c": None,
        }
        assert {
            **null_reading,
            "wthr_date": T1,
            "year": "2022",
            "month": "12",
            "day": "01",
        } in payloads

    def test_pipeline_populates_all_topics_and_quarantines_invalid_readings(self, out):
        topic_names = "weather", "days", "published"
        weather_topic, days_topic, published_topic = (
            FolderTopic(out / "run=1" / name) for name in topic_names
        )
        assert (weather_topic.read().count(), days_topic.read().count()) == (10, 3)
        assert sorted(r.msg_key for r in published_topic.read().collect()) == [
            f"1/{t}" for t in (T1, T3, T4)
        ]
        quarantined_df = load_table(out / "run=1/decoded_weather").filter(
            "destination = 'quarantine'"
        )
        assert [row.status for row in quarantined_df.collect()] == ["out_of_range"]

    def test_restart_publishes_only_changed_records(self, out):
        records = sorted(
            FolderTopic(out / "restart_drill/drill=1/topic").read().collect()
        )
        assert [(r.msg_key, r.msg_headers["n"]) for r in records[6:]] == [
            (f"1/{T1}", "2")
        ]

    def test_replay_appends_after_records_from_previous_run(self, out):
        records = (
            FolderTopic(out / "reset_drill/drill=1/topic")
            .read()
            .orderBy("msg_id")
            .collect()
        )
        assert [record.msg_headers["run_number"] for record in records] == ["1"] * 6 + [
            "2"
        ] * 6
