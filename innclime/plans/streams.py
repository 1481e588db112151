"""Entry points that run the streaming jobs until all available input is processed.

To run a job continuously instead, build it from ``innclime.streaming`` and call ``start``.

Four jobs append rows that depend on arrival order. Their ``allowed_delay`` sets how far a reading
may lag the latest one. Readings beyond that are still processed, and logged in a ``late`` folder.
``forget_after`` evicts join state that only records lagging by more than that duration could need.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.counts import weighted_count
from innclime.functions.dates import arrival_time_us, period_start
from innclime.functions.keys import key_prefix, format_key_part
from innclime.operators.arrival import WINDOW_US
from innclime.operators.cells import measured
from innclime.operators.days import distinct_date_strings
from innclime.operators.decode import decode, get_header
from innclime.operators.hotels import deduplicate_hotels
from innclime.operators.joins import join_null_safe
from innclime.operators.records import compact, latest_by_key
from innclime.schemas import (
    PARTITION_COLUMNS,
    HOTEL_DAY,
    HOTEL_DAY_COLUMNS,
    TABLE_SCHEMAS,
)
from innclime.session import tasks_for_rows
from innclime.sources.folders import Folder, materialize, output_folder
from innclime.sources.outputs import BatchLog, save_table
from innclime.sources.tables import read_table, stream_table, stream_table_repartitioned
from innclime.sources.topics import TOMBSTONE_RETENTION
from innclime.streaming.changelog import EagerChangelogJob, ThrottledUpdatesJob
from innclime.streaming.hotel_daily import HotelDailyJob
from innclime.streaming.inbox import union_streams
from innclime.streaming.ingest import ArchiveSinkJob, ReadingDedupJob, UniqueDaysJob
from innclime.streaming.jobs import PUBLISH_INTERVAL
from innclime.streaming.joins import HotelDayReadingsJob, HotelDaySpineJob
from innclime.streaming.monitoring import CellSilenceJob, IngestMonitorJob
from innclime.streaming.replay import Replay
from innclime.streaming.serving import (
    CompactLogJob,
    PublishedServingJob,
    StaticHotelMeansJob,
)
from innclime.streaming.watermarked import ALLOWED_DELAY

_FEED_TABLES = ("hotel_feed", "day_feed", "weather_feed")
_MESSAGE_TABLES = ("hotel_messages", "day_messages", "weather_messages")


def hotel_daily_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reset: bool = False,
    every: timedelta = PUBLISH_INTERVAL,
    run_for: timedelta = timedelta(0),
) -> DataFrame:
    """Maintain a table of mean temperature per hotel and date from the three JSON streams.

    Resumes from the last run, unless ``reset`` is set to discard the state and replay all input.
    Stops once caught up or, if ``run_for`` is set, publishes at interval ``every`` for that long.
    """
    streams = (
        stream_table_repartitioned(spark, data_dir, name) for name in _MESSAGE_TABLES
    )
    job = HotelDailyJob.from_messages(
        _job_folder(spark, out_dir, "application"), *streams, reset=reset
    )
    return (job.run_for(run_for, every) if run_for else job.catch_up()).result()


def hotel_daily_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: datetime = datetime(2023, 2, 10, tzinfo=UTC),
) -> DataFrame:
    """Simulate a restart: stop the three-stream job midway, resume it, and compare the counts."""
    folder = _job_folder(spark, out_dir, "restart_drill").next_numbered("drill")
    input_logs = {
        name: BatchLog(folder / name, TABLE_SCHEMAS[name]) for name in _FEED_TABLES
    }
    before_stop = F.col("arrived_at") < F.lit(stop_at)

    join_keys = ["hotel_id", "wthr_date"]
    snapshots = []
    for arrival_filter in (before_stop, ~before_stop):
        for name, log in input_logs.items():
            log.append(read_table(spark, data_dir, name).filter(arrival_filter))
        job = HotelDailyJob(folder, *(log.stream() for log in input_logs.values()))
        snapshots.append(
            materialize(job.catch_up().result().select(*join_keys, "n", "avg_tmpr_c"))
        )

    state_at_stop, final_state = snapshots
    counts_at_stop = state_at_stop.select(*join_keys, F.col("n").alias("n_at_stop"))
    # Force a sort-merge join: the counts compress so well that Spark would broadcast millions of rows.
    compared = join_null_safe(
        final_state, counts_at_stop.hint("merge"), join_keys, "left"
    )
    return compared.select(*join_keys, "n_at_stop", "n", "avg_tmpr_c")


def hotel_daily_reset_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a reset: run the three-stream job, then replay all input into the same output.

    Returns the latest record per key in the output topic, and the run that wrote it.
    """
    folder = _job_folder(spark, out_dir, "reset_drill").next_numbered("drill")
    hotels, days, readings = (
        stream_table(spark, data_dir, name) for name in _FEED_TABLES
    )
    days, readings = (
        s.withColumn("wthr_date", format_key_part("wthr_date"))
        for s in (days, readings)
    )
    HotelDailyJob(folder, hotels, days, readings).catch_up()
    replay_job = HotelDailyJob(folder, hotels, days, readings, reset=True).catch_up()

    records = decode(
        replay_job.topic.read(), HOTEL_DAY, ["avg_tmpr_c"], trusted=True
    ).withColumns(
        {"run_number": get_header("run_number", "int"), "n": get_header("n", "bigint")}
    )
    # Each key has at most one record per batch, so map-side aggregation would not shrink the shuffle.
    n_tasks = tasks_for_rows(spark, replay_job.topic.read().count())
    by_hotel = records.withColumn("hotel", key_prefix("msg_key")).repartition(
        n_tasks, "hotel"
    )
    latest_records = latest_by_key(
        by_hotel, ["hotel", "msg_key"], ["run_number", "n", "avg_tmpr_c"]
    )
    return latest_records.drop("hotel")


def stream_live_publication(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: timedelta = PUBLISH_INTERVAL,
    run_for: timedelta = timedelta(0),
) -> DataFrame:
    """Run the application in processing time over continuously growing message tables.

    Windows are based on the time a record is read. Once per interval, the running means are
    published for the keys that changed. After ``run_for``, and at least one publication, the job
    catches up and compacts its output topic. ``n_superseded`` counts a key's earlier records.
    """
    folder = _job_folder(spark, out_dir, "live")
    streams = (
        stream_table_repartitioned(spark, data_dir, name) for name in _MESSAGE_TABLES
    )
    job = HotelDailyJob.from_messages(folder, *streams, wall_clock=True)
    job.run_for(run_for, every).catch_up()
    published = job.topic.read()
    by_key = published.repartition(tasks_for_rows(spark, published.count()), "msg_key")
    compacted = save_table(compact(by_key), folder / "compacted")
    records = decode(compacted, HOTEL_DAY, trusted=True)
    return records.select(
        "msg_key", *HOTEL_DAY_COLUMNS, get_header("n", "bigint"), "n_superseded"
    )


def stream_join_state_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forget_after: timedelta = timedelta(days=1),
) -> DataFrame:
    """Run the three-stream job with join state expiry, and report the retained state per date.

    Feeds are replayed in arrival order, so no match is lost. Readings are evicted once they lag the
    latest arrival by one window plus ``forget_after``; hotels and days one window later.
    """
    folder = _job_folder(spark, out_dir, "expiring")
    kinds = ("hotel", "day", "weather")
    feeds = {
        kind: read_table(spark, data_dir, name)
        for kind, name in zip(kinds, _FEED_TABLES)
    }
    replay = Replay(folder / "input", union_streams(**feeds), ["kind", "msg_id"])
    streams = (
        replay.stream.filter(F.col("kind") == k).select(feeds[k].columns) for k in kinds
    )
    job = HotelDailyJob(folder, *streams, forget_after=forget_after)
    replay.play(job, period_start(arrival_time_us(), WINDOW_US))

    combined = union_streams(
        hotel_day=job.table.read().select("wthr_date", "n", "sum_c"),
        reading=measured(feeds["weather"]).select("wthr_date"),
        held=measured(job.inbox.held("weather")).select("wthr_date"),
    )
    return combined.groupBy("wthr_date").agg(
        F.count_if(F.col("kind") == "hotel_day").alias("n_hotels"),
        weighted_count("n").alias("n_matches"),
        F.try_divide(F.sum("sum_c"), F.sum("n")).alias("avg_tmpr_c"),
        F.count_if(F.col("kind") == "reading").alias("n_readings"),
        F.count_if(F.col("kind") == "held").alias("n_held"),
    )


def stream_output_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_deletes: timedelta = TOMBSTONE_RETENTION,
    n_batches: int = 4,
) -> DataFrame:
    """Compact the output topic as it is written, and return the retained records.

    Records are replayed in offset order, in ``n_batches`` ranges. ``n_stored`` counts the records
    in all of the topic's files, including files superseded by compaction but not yet deleted.
    """
    folder = _job_folder(spark, out_dir, "compact_log")
    records = read_table(spark, data_dir, "published_messages")
    min_offset, max_offset = records.agg(F.min("msg_id"), F.max("msg_id")).first()
    offsets_per_batch = ((max_offset or 0) - (min_offset or 0)) // n_batches + 1
    replay = Replay(folder / "input", records, ["msg_id"])
    job = CompactLogJob(folder, replay.stream, keep_deletes)
    replay.play(
        job,
        F.expr(
            f"(cast(msg_id as decimal(20)) - {min_offset or 0}) div {offsets_per_batch}"
        ),
    )
    job.topic.clean(keep_deletes, dirty_share=0)

    superseded = job.topic.log.read_folders(
        [Folder(spark, p) for p in job.topic.log.superseded()]
    )
    n_stored = (
        job.result().union(superseded).agg(F.count("*")).scalar().alias("n_stored")
    )
    return job.result().select("msg_key", "msg_id", "arrived_at", "msg_value", n_stored)


def stream_hotel_day_spine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the hotel and day streams within the ten-day arrival window."""
    hotels, days = (
        stream_table(spark, data_dir, name) for name in ("hotel_feed", "day_feed")
    )
    return (
        HotelDaySpineJob(_job_folder(spark, out_dir, "spine"), hotels, days)
        .catch_up()
        .result()
    )


def stream_hotel_day_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
    forget_after: timedelta | None = None,
) -> DataFrame:
    """Chain both windowed joins to match hotel-days to readings, with a null row if unmatched."""
    streams = (stream_table(spark, data_dir, name) for name in _FEED_TABLES)
    folder = _job_folder(spark, out_dir, "day_readings")
    return (
        HotelDayReadingsJob(folder, *streams, allowed_delay, forget_after)
        .finish()
        .result()
    )


def stream_static_hotel_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a serving table of means from the weather stream, for static hotels and days."""
    job = StaticHotelMeansJob(
        _job_folder(spark, out_dir, "static_means"),
        deduplicate_hotels(read_table(spark, data_dir, "hotel_feed")),
        distinct_date_strings(read_table(spark, data_dir, "day_feed")),
        stream_table(spark, data_dir, "weather_feed"),
    )
    return job.catch_up().result()


def stream_eager_changelog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
    forget_after: timedelta | None = None,
) -> DataFrame:
    """Emit a changelog of hotel-day means: an immediate null row, then one update per reading."""
    job = EagerChangelogJob(
        _job_folder(spark, out_dir, "eager_changelog"),
        stream_table(spark, data_dir, "hotel_feed"),
        distinct_date_strings(read_table(spark, data_dir, "day_feed")),
        stream_table(spark, data_dir, "weather_feed"),
        allowed_delay=allowed_delay,
        forget_after=forget_after,
    )
    return job.finish().result()


def stream_throttled_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> DataFrame:
    """Throttle each hotel-day's updates to at most one per 400 seconds of arrival time."""
    job = ThrottledUpdatesJob(
        _job_folder(spark, out_dir, "throttled_updates"),
        deduplicate_hotels(read_table(spark, data_dir, "hotel_feed")),
        distinct_date_strings(read_table(spark, data_dir, "day_feed")),
        stream_table(spark, data_dir, "weather_feed"),
        allowed_delay=allowed_delay,
    )
    return job.finish().result()


def stream_unique_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each distinct date in the weather stream to the days topic once."""
    readings = stream_table(spark, data_dir, "weather_feed")
    return (
        UniqueDaysJob(_job_folder(spark, out_dir, "unique_days"), readings)
        .catch_up()
        .result()
    )


def stream_reading_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> DataFrame:
    """Deduplicate redelivered readings in the weather stream, retaining state for ten days."""
    readings = stream_table(spark, data_dir, "weather_feed")
    folder = _job_folder(spark, out_dir, "reading_dedup")
    return (
        ReadingDedupJob(folder, readings, allowed_delay=allowed_delay).finish().result()
    )


def stream_archive_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw weather stream to daily partitions or quarantine, and return counts for each."""
    messages = stream_table_repartitioned(spark, data_dir, "weather_messages")
    landed = (
        ArchiveSinkJob(_job_folder(spark, out_dir, "archive_sink"), messages)
        .catch_up()
        .result()
    )
    archived_c = F.when(F.col("destination") == "archive", F.col("avg_tmpr_c"))
    return landed.groupBy("destination", *PARTITION_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("msg_id").alias("n_messages"),
        F.avg(archived_c).alias("avg_tmpr_c"),
    )


def stream_published_serving_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the output topic into a serving table with the latest decoded row per key."""
    messages = stream_table_repartitioned(spark, data_dir, "published_messages")
    table = (
        PublishedServingJob(_job_folder(spark, out_dir, "serving"), messages)
        .catch_up()
        .result()
    )
    return table.select(
        "msg_key",
        "msg_id",
        "hotel_id",
        "hotel_name",
        "wthr_date",
        "avg_tmpr_f",
        "avg_tmpr_c",
    )


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report hourly metrics for the weather topic: volume, partition skew and invalid messages."""
    messages = stream_table(spark, data_dir, "weather_messages")
    return (
        IngestMonitorJob(_job_folder(spark, out_dir, "ingest_monitor"), messages)
        .catch_up()
        .result()
    )


def stream_cell_silence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a cell containing hotels reports no temperature for more than a day."""
    job = CellSilenceJob(
        _job_folder(spark, out_dir, "cell_silence"),
        read_table(spark, data_dir, "hotel_feed"),
        stream_table(spark, data_dir, "weather_feed"),
    )
    return job.catch_up().result()


def _job_folder(spark: SparkSession, out_dir: str | None, name: str) -> Folder:
    """Return a job-specific subfolder, so that several jobs can share one ``out_dir``."""
    return output_folder(spark, out_dir) / name
