"""Streaming jobs across several batches, stops and failures."""

import json
from datetime import timedelta
from pathlib import Path
from random import Random
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from innclime.operators.days import distinct_date_strings
from innclime.operators.hotels import deduplicate_hotels
from innclime.plans import streams
from innclime.schemas import DAY, HOTEL, READING
from innclime.session import BATCH_BYTES_PER_TASK, tuned
from innclime.sources.tables import read_table, stream_table
from innclime.sources.topics import FolderTopic
from innclime.streaming.changelog import EagerChangelogJob, ThrottledUpdatesJob
from innclime.streaming.hotel_daily import HotelDailyJob
from innclime.streaming.ingest import ReadingDedupJob
from innclime.streaming.joins import HotelDayReadingsJob, HotelDaySpineJob
from innclime.streaming.watermarked import WatermarkedJob
from tests.awkward import generate_edge_case_tables
from tests.building import (
    START,
    make_day,
    hotel,
    make_message,
    with_positions,
    make_reading,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, assert_same_rows, query

PLACE, DATE = (49.2, -114.2), "2022-12-01"
HOUR = timedelta(hours=1)
FEED_TABLES = ("hotel_feed", "day_feed", "weather_feed")
MESSAGE_TABLES = ("hotel_messages", "day_messages", "weather_messages")


def deliveries(part_of):
    """The awkward topics in three deliveries."""
    parts = [{}, {}, {}]
    for name, rows in generate_edge_case_tables().items():
        for row in rows if name != "weather_archive" else []:
            parts[part_of(row)].setdefault(name, []).append(row)
    return parts


def delete_last_commit(folder):
    """As if the job had died after writing its output, so that Spark delivers the batch again."""
    (commits,) = Path(folder.path).rglob("checkpoint/commits")
    last = max(int(commit.name) for commit in commits.glob("[0-9]*"))
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def time_after_start(**duration):
    return START + timedelta(**duration)


@pytest.mark.parametrize(
    "job",
    [
        streams.hotel_daily_stream,
        streams.stream_hotel_day_spine,
        streams.stream_unique_days,
        streams.stream_archive_sink,
        streams.stream_published_serving_table,
        streams.stream_ingest_monitor,
    ],
)
def test_any_order_restarts_and_a_repeated_batch_change_nothing(
    spark, tmp_path, folder, job
):
    random = Random(0)
    for number, delivery in enumerate(deliveries(lambda _: random.randrange(3))):
        data = write_tables(tmp_path, **delivery)
        assert_matches_reference_sql(job(spark, data, folder.path), job.__name__, data)
        if number == 1:
            delete_last_commit(folder)


@pytest.mark.parametrize(
    "job", [streams.stream_static_hotel_means, streams.stream_cell_silence]
)
def test_the_same_holds_with_fixed_hotels_and_days(spark, tmp_path, folder, job):
    tables = generate_edge_case_tables()
    data = write_tables(
        tmp_path, hotel_feed=tables["hotel_feed"], day_feed=tables["day_feed"]
    )
    assert_matches_reference_sql(job(spark, data, folder.path), job.__name__, data)
    for half in (0, 1):
        delete_last_commit(folder)
        write_tables(tmp_path, weather_feed=tables["weather_feed"][half::2])
        assert_matches_reference_sql(job(spark, data, folder.path), job.__name__, data)


@pytest.mark.parametrize(
    ("job", "fixed"),
    [
        (streams.stream_hotel_day_readings, ()),
        (streams.stream_eager_changelog, ("day_feed",)),
        (streams.stream_throttled_updates, ("day_feed", "hotel_feed")),
        (streams.stream_reading_dedup, ()),
    ],
)
def test_disorder_within_the_allowed_delay_changes_nothing(
    spark, tmp_path, folder, monkeypatch, job, fixed
):
    random = Random(0)

    def part_of(row):
        seen_at = row["arrived_at"] + timedelta(minutes=random.randrange(50))
        return sum(
            seen_at >= time_after_start(days=days, minutes=25) for days in (10, 21)
        )

    joins = job in (streams.stream_hotel_day_readings, streams.stream_eager_changelog)
    bounds = {"allowed_delay": HOUR} | ({"forget_after": HOUR} if joins else {})
    data = write_tables(
        tmp_path, **{name: generate_edge_case_tables()[name] for name in fixed}
    )
    with monkeypatch.context() as input_goes_on:
        input_goes_on.setattr(WatermarkedJob, "finish", WatermarkedJob.catch_up)
        for number, delivery in enumerate(deliveries(part_of)):
            write_tables(
                tmp_path, **{n: rows for n, rows in delivery.items() if n not in fixed}
            )
            if number < 2:
                assert not job(spark, data, folder.path, **bounds).isEmpty()
    delete_last_commit(folder)
    assert_matches_reference_sql(
        job(spark, data, folder.path, **bounds), job.__name__, data
    )
    assert_matches_reference_sql(
        job(spark, data, folder.path, **bounds), job.__name__, data
    )


@pytest.mark.parametrize(
    "job", [streams.stream_hotel_day_readings, streams.stream_reading_dedup]
)
def test_a_backlog_in_any_order_is_released_in_order(spark, tmp_path, folder, job):
    random = Random(1)
    for delivery in deliveries(lambda _: random.randrange(3)):
        data = write_tables(tmp_path, **delivery)
    with tuned(spark, {BATCH_BYTES_PER_TASK.key: 1}):
        assert_matches_reference_sql(
            job(spark, data, folder.path, timedelta(days=90)), job.__name__, data
        )
    assert len(list(Path(folder.path).rglob("checkpoint/commits/[0-9]*"))) > 3


@pytest.mark.parametrize(
    "job", [streams.stream_eager_changelog, streams.stream_throttled_updates]
)
def test_readings_that_lag_by_hours_keep_their_place(spark, tmp_path, folder, job):
    write_tables(
        tmp_path,
        hotel_feed=with_positions([hotel(1, PLACE)]),
        day_feed=with_positions([make_day(DATE)]),
    )
    for hours in ([8], [1, 2]):
        sent = [
            make_reading(
                PLACE, DATE, float(hour), arrived_at=time_after_start(hours=hour)
            )
            for hour in hours
        ]
        data = write_tables(tmp_path, weather_feed=with_positions(sent, hours[0]))
    with tuned(spark, {BATCH_BYTES_PER_TASK.key: 1}):
        assert_matches_reference_sql(job(spark, data, folder.path), job.__name__, data)


def test_a_missing_table_is_an_error_and_not_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="weather_feed"):
        streams.stream_unique_days(spark, str(tmp_path))


def make_hotel_daily_job(spark, data, folder, **options):
    inputs = (stream_table(spark, data, name) for name in MESSAGE_TABLES)
    return HotelDailyJob.from_messages(folder, *inputs, **options)


def write_single_hotel_day_tables(tmp_path, *weather_values):
    return write_tables(
        tmp_path,
        hotel_messages=with_positions([make_message(hotel(1, PLACE), HOTEL)]),
        day_messages=with_positions([make_message(make_day(DATE), DAY)]),
        weather_messages=with_positions(
            [{"msg_value": value} for value in weather_values]
        ),
    )


def send_reading(tmp_path, msg_id, celsius):
    sent = with_positions(
        [make_message(make_reading(PLACE, DATE, celsius), READING)], msg_id
    )
    write_tables(tmp_path, weather_messages=sent)


def collect_published_means(job):
    records = job.topic.read().orderBy("msg_id").collect()
    return [
        (record.msg_key, json.loads(record.msg_value)["avg_tmpr_c"])
        for record in records
    ]


def test_a_hotel_day_is_published_at_once_and_then_corrected(spark, tmp_path, folder):
    # The two bad messages are made up for the test.
    job = make_hotel_daily_job(
        spark,
        write_single_hotel_day_tables(tmp_path, "broken", '{"lat":91}', None),
        folder,
    )
    job.catch_up()
    for msg_id, celsius in ((10, 4.0), (11, 8.0)):
        send_reading(tmp_path, msg_id, celsius)
        job.catch_up()
    assert collect_published_means(job) == [
        (f"1/{DATE}", mean) for mean in (None, 4.0, 6.0)
    ]
    assert sorted(
        job.quarantine.read().select("source", "status", "msg_value").collect()
    ) == [
        ("weather", "malformed", "broken"),
        ("weather", "out_of_range", '{"lat":91}'),
    ]


def test_the_application_can_keep_its_output_compact(spark, tmp_path, folder):
    job = make_hotel_daily_job(
        spark, write_single_hotel_day_tables(tmp_path), folder, clean_output=True
    ).catch_up()
    for msg_id, celsius in ((10, 4.0), (11, 8.0)):
        send_reading(tmp_path, msg_id, celsius)
        job.catch_up()
    assert len(collect_published_means(job)) < 3 and collect_published_means(job)[
        -1
    ] == (f"1/{DATE}", 6.0)
    assert job.topic.log.superseded() == []


def test_a_new_hotel_writes_only_its_own_rows(spark, tmp_path, folder):
    hotels = with_positions([hotel(hotel_id, PLACE) for hotel_id in range(51)])
    days = with_positions([make_day(f"2022-12-{number}") for number in range(10, 20)])
    data = write_tables(tmp_path, hotel_feed=hotels[:-1], day_feed=days)
    job = HotelDailyJob(
        folder, *(stream_table(spark, data, name) for name in FEED_TABLES)
    ).catch_up()
    write_tables(tmp_path, hotel_feed=hotels[-1:])
    assert job.catch_up().result().count() == 510
    assert [
        job.table.log.read([batch]).count() for batch in job.table.log.batches()
    ] == [500, 10]


def test_join_state_expires_and_no_match_is_lost(spark, awkward_dir, folder):
    expected = query(
        awkward_dir,
        """
        SELECT wthr_date, count(DISTINCT hotel_id), count(c), avg(c), count(age),
               count(*) FILTER (age <= 10), count(*) FILTER (age <= 20)
        FROM (SELECT wthr_date, hotel_id, c FROM timely_matches
              UNION ALL BY NAME
              SELECT wthr_date, (latest - us) / 864e8 AS age
              FROM feed, (SELECT max(epoch_us(arrived_at)) AS latest FROM (
                  FROM hotel_feed UNION BY NAME FROM day_feed UNION BY NAME FROM weather_feed))
              WHERE cell IS NOT NULL AND c IS NOT NULL)
        GROUP BY ALL
        """,
    )
    limits = {row[0]: row[4:] for row in expected}
    assert any(most < n_readings for n_readings, _, most in limits.values())
    for _ in range(2):
        result = streams.stream_join_state_expiry(
            spark, awkward_dir, folder.path
        ).collect()
        assert_same_rows([row[:5] for row in result], [row[:5] for row in expected])
        assert all(
            limits[r.wthr_date][1] <= r.n_held <= limits[r.wthr_date][2] for r in result
        )


def test_a_failure_between_table_and_topic_neither_loses_nor_doubles(
    spark, tmp_path, folder
):
    class UnreachableTopic(FolderTopic):
        def append(self, records, batch=None):
            raise ConnectionError("topic is down")

    data = write_single_hotel_day_tables(tmp_path)
    send_reading(tmp_path, 10, 4.0)
    with pytest.raises(StreamingQueryException, match="topic is down"):
        make_hotel_daily_job(
            spark, data, folder, topic=UnreachableTopic(folder / "topic")
        ).catch_up()
    job = make_hotel_daily_job(spark, data, folder).catch_up()
    assert job.result().select("avg_tmpr_c", "n").collect() == [(4.0, 1)]
    assert collect_published_means(job) == [(f"1/{DATE}", 4.0)]


def test_a_reset_keeps_the_old_output_readable_and_doubles_nothing(
    spark, tmp_path, folder
):
    data = write_single_hotel_day_tables(tmp_path)
    send_reading(tmp_path, 10, 4.0)
    make_hotel_daily_job(spark, data, folder).catch_up()
    replay = make_hotel_daily_job(spark, data, folder, reset=True)
    assert replay.result().select("avg_tmpr_c", "n").collect() == [(4.0, 1)]
    assert replay.catch_up().result().select("avg_tmpr_c", "n").collect() == [(4.0, 1)]
    assert len(collect_published_means(replay)) == 2


def test_a_strict_application_stops_at_a_bad_message(spark, tmp_path, folder):
    job = make_hotel_daily_job(
        spark, write_single_hotel_day_tables(tmp_path, "broken"), folder, strict=True
    )
    with pytest.raises(StreamingQueryException, match="Message 1 is malformed"):
        job.catch_up()


def test_a_stop_request_lets_the_batch_in_progress_end(spark, tmp_path, folder):
    stop = Event()

    class StoppingTopic(FolderTopic):
        def append(self, records, batch=None):
            stop.set()
            Event().wait(1.5)
            super().append(records, batch)

    job = make_hotel_daily_job(
        spark,
        write_single_hotel_day_tables(tmp_path),
        folder,
        topic=StoppingTopic(folder / "topic"),
    )
    job.run_until(stop)
    assert collect_published_means(job) == [(f"1/{DATE}", None)]
    assert not spark.streams.active


def test_by_the_wall_clock_everything_read_today_matches(spark, tmp_path, folder):
    for names in (MESSAGE_TABLES[:2], MESSAGE_TABLES[2:]):
        data = write_tables(
            tmp_path, **{name: generate_edge_case_tables()[name] for name in names}
        )
        result = streams.stream_live_publication(spark, data, folder.path)
    expected = query(
        data,
        """
        SELECT h.hotel_id, d.wthr_date, avg(w.avg_tmpr_c), count(w.msg_id), sign(count(w.msg_id))
        FROM sent_hotels h CROSS JOIN messages d
        LEFT JOIN sent_readings w ON w.cell = h.geohash AND w.wthr_date = d.wthr_date
        WHERE topic = 'day' AND status = 'ok' AND msg_key = 'dummy' AND d.wthr_date <> 'null'
        GROUP BY ALL
        """,
    )
    rows = result.select("hotel_id", "wthr_date", "avg_tmpr_c", "n", "n_superseded")
    assert_same_rows(
        [tuple(row) for row in rows.filter("wthr_date <> 'null'").collect()], expected
    )


@pytest.mark.parametrize(("place", "match"), [((0.0, 0.0), None), (PLACE, 1)])
def test_the_null_row_waits_for_the_weather_stream(
    spark, tmp_path, folder, place, match
):
    hotels = with_positions(
        [hotel(1, PLACE), hotel(2, PLACE, arrived_at=time_after_start(days=60))]
    )
    data = write_tables(
        tmp_path, hotel_feed=hotels, day_feed=with_positions([make_day(DATE)])
    )
    job = HotelDayReadingsJob(
        folder, *(stream_table(spark, data, name) for name in FEED_TABLES), HOUR
    )
    assert job.catch_up().result().isEmpty()
    lagging = make_reading(place, DATE, None)
    closing = make_reading(
        (0.0, 0.0),
        DATE,
        1.0,
        arrived_at=time_after_start(days=10, hours=1, milliseconds=1),
    )
    write_tables(tmp_path, weather_feed=with_positions([lagging, closing]))
    assert job.catch_up().result().collect() == [(1, 1, match, 1, DATE, None)]


def run_with_a_late_reading(tmp_path, job, late_celsius):
    """Two readings move the watermark on by days; then one comes that arrived before both."""
    on_time = [
        make_reading(PLACE, DATE, c, arrived_at=time_after_start(days=d))
        for c, d in ((2.0, 1), (4.0, 5))
    ]
    write_tables(tmp_path, weather_feed=with_positions(on_time))
    job.catch_up()
    write_tables(
        tmp_path,
        weather_feed=with_positions([make_reading(PLACE, DATE, late_celsius)], 3),
    )
    assert [row.msg_id for row in job.finish().late.read().collect()] == [3]
    return job.result()


@pytest.mark.parametrize("job_class", [EagerChangelogJob, ThrottledUpdatesJob])
def test_a_reading_that_is_too_late_is_counted_and_reported(
    spark, tmp_path, folder, job_class
):
    data = write_tables(
        tmp_path,
        hotel_feed=with_positions([hotel(1, PLACE)]),
        day_feed=with_positions([make_day(DATE)]),
    )
    hotels = stream_table(spark, data, "hotel_feed")
    if job_class is ThrottledUpdatesJob:
        hotels = deduplicate_hotels(read_table(spark, data, "hotel_feed"))
    dates = distinct_date_strings(read_table(spark, data, "day_feed"))
    readings = stream_table(spark, data, "weather_feed")
    job = job_class(folder, hotels, dates, readings, allowed_delay=HOUR)
    versions = (
        run_with_a_late_reading(tmp_path, job, 9.0)
        .filter("n > 0")
        .select("n", "avg_tmpr_c")
    )
    assert sorted(versions.collect()) == [(1, 2.0), (2, 5.5), (3, 5.0)]


@pytest.mark.parametrize(("late_celsius", "kept"), [(9.0, [1, 2, 3]), (2.0, [1, 2])])
def test_a_late_reading_is_kept_unless_its_copy_is_out(
    spark, tmp_path, folder, late_celsius, kept
):
    readings = stream_table(spark, write_tables(tmp_path), "weather_feed")
    job = ReadingDedupJob(folder, readings, allowed_delay=HOUR)
    result = run_with_a_late_reading(tmp_path, job, late_celsius)
    assert sorted(row.msg_id for row in result.collect()) == kept


def test_an_interrupted_release_is_repeated_before_the_next(spark, tmp_path, folder):
    class FailingJob(ReadingDedupJob):
        def _first_copies(self, passed):
            raise ConnectionError("storage is down")

    data = write_tables(
        tmp_path, weather_feed=with_positions([make_reading(PLACE, DATE, 1.0)])
    )
    readings = stream_table(spark, data, "weather_feed")
    with pytest.raises(StreamingQueryException, match="storage is down"):
        FailingJob(folder, readings).finish()
    again = make_reading(PLACE, DATE, 1.0, arrived_at=time_after_start(days=30))
    write_tables(tmp_path, weather_feed=with_positions([again], 2))
    job = ReadingDedupJob(folder, readings).finish()
    assert sorted(row.msg_id for row in job.result().collect()) == [1, 2]


def test_the_memory_of_copies_levels_off(spark, tmp_path, folder):
    for number in range(8):
        sent = make_reading(
            PLACE, DATE, float(number), arrived_at=time_after_start(days=6 * number)
        )
        data = write_tables(tmp_path, weather_feed=with_positions([sent], number))
    with tuned(spark, {BATCH_BYTES_PER_TASK.key: 1}):
        job = ReadingDedupJob(
            folder, stream_table(spark, data, "weather_feed")
        ).catch_up()
    assert job.result().count() == 6
    assert len(list(Path(folder.path).glob("inbox/batch=*/*/period=*"))) <= 2
    assert (
        spark.read.format("statestore").load((folder / "checkpoint").path).count() == 2
    )


def test_the_spine_evicts_old_rows_when_asked_to(spark, tmp_path, folder):
    arrivals = (START, time_after_start(days=40))
    data = write_tables(
        tmp_path,
        hotel_feed=with_positions([hotel(1, PLACE, arrived_at=at) for at in arrivals]),
        day_feed=with_positions([make_day(DATE, arrived_at=at) for at in arrivals]),
    )
    hotels, days = (stream_table(spark, data, name) for name in FEED_TABLES[:2])
    job = HotelDaySpineJob(folder, hotels, days, forget_after=timedelta(hours=1))
    running = job.start(timedelta(0))
    running.processAllAvailable()
    running.stop()
    assert sum(p.stateOperators[0].numRowsRemoved for p in running.recentProgress) > 0
    assert job.result().count() == 2
