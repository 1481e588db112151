from pathlib import Path

import pytest
from pyspark.sql import functions as F

from innclime.sources.folders import materialize, output_folder, scratch_scope
from innclime.sources.outputs import BatchLog, KeyedTable, load_table, save_table
from innclime.sources.topics import (
    FolderTopic,
    from_kafka_rows,
    open_topic,
    to_kafka_rows,
)

SCHEMA = "key string, value int"


def make_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def make_failing_df(spark):
    return make_df(spark, ("a", 9)).withColumn(
        "value", F.raise_error("on purpose").cast("int")
    )


def test_failed_save_preserves_previous_version(spark, folder):
    assert load_table(folder) is None
    save_table(make_df(spark, ("a", 1)), folder)
    with pytest.raises(Exception, match="on purpose"):
        save_table(make_failing_df(spark), folder)
    assert load_table(folder).collect() == [("a", 1)]


def test_append_is_idempotent_per_batch_id(spark, folder):
    log = BatchLog(folder, SCHEMA)
    assert log.read().collect() == []
    for batch_id in (0, 0, 1):
        log.append(make_df(spark, ("a", batch_id)), batch_id)
    assert sorted(log.read().collect()) == [("a", 0), ("a", 1)]


def test_stream_ignores_uncommitted_batches(spark, folder):
    log = BatchLog(folder / "log", SCHEMA)
    log.append(make_df(spark, ("whole", 1)))
    make_df(spark, ("unfinished", 2)).write.parquet(log.folder.staging().path)
    writer = log.stream().writeStream.option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    writer.trigger(availableNow=True).start((folder / "copy").path).awaitTermination()
    assert spark.read.parquet((folder / "copy").path).collect() == [("whole", 1)]


def test_upsert_replaces_by_key_and_tolerates_replays_and_failures(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["key"], cluster_by="key")
    table.upsert(make_df(spark, ("a", 1), ("b", 1), (None, 1)), 0)
    initial_snapshot_df = table.read()
    with pytest.raises(Exception, match="on purpose"):
        table.merge(make_df(spark, ("a", 9)), lambda *_: make_failing_df(spark), 1)
    assert dict(table.read().collect()) == {"a": 1, "b": 1, None: 1}

    table.upsert(make_df(spark, ("a", None), (None, 2), ("c", 2)), 1)
    table.upsert(make_df(spark, ("a", 7)), 1)
    table.upsert(make_df(spark), 2)
    assert table.read().count() == 4
    assert dict(table.read().collect()) == {"a": None, "b": 1, None: 2, "c": 2}
    assert dict(initial_snapshot_df.collect()) == {"a": 1, "b": 1, None: 1}


def test_upsert_is_incremental_and_compaction_bounds_segment_count(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["key"], cluster_by="key")
    table.upsert(spark.range(50_000).selectExpr("string(id) as key", "0 as value"))
    for value in range(1, 15):
        assert (
            table.upsert(spark.sql(f"select '7' as key, {value} as value")).count() == 1
        )
        table.compact()
        assert len(folder.names("batch=")) <= 6
    assert (folder / "batch=0").exists()
    assert table.read().selectExpr("count(*)", "sum(value)").first() == (50_000, 14)


def test_rewrite_deletes_only_segments_written_by_current_run(spark, folder):
    log = BatchLog(folder, SCHEMA)
    make_df(spark, ("a", 0)).write.parquet(log.batch_folder(0).path)
    log.append(make_df(spark, ("a", 1)))
    log.rewrite(log.segments(), log.read([1]))
    assert folder.names("batch=") == ["batch=0", "batch=0-1"]
    assert log.superseded() == [log.batch_folder(0).path]
    assert log.read().collect() == [("a", 1)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert output_folder(spark, None).path.startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(checkpoint_dir) and file.exists()
    assert not file.exists()
    assert outer_scope_df.count() == 3


def test_folder_topic_offsets_increase_across_batches(spark, folder):
    topic = open_topic(spark, folder.path)
    assert isinstance(topic, FolderTopic)
    for value, count in (("old", 20), ("none", 0), ("new", 20)):
        topic.append(spark.range(count).select(F.lit(value).alias("msg_value")))
    records = topic.read().orderBy("msg_id").collect()
    assert [record.msg_value for record in records] == ["old"] * 20 + ["new"] * 20
    assert len({record.msg_id for record in records}) == 40


def test_parses_kafka_url_into_connector_options(spark):
    topic = open_topic(
        spark, "kafka://one.example:9092,two.example:9092/weather?minPartitions=64"
    )
    assert topic.read_options["minPartitions"] == "64"
    assert topic.read_options["subscribe"] == topic.write_options["topic"] == "weather"
    assert topic.read_options["startingOffsets"] == "earliest"
    assert int(topic.read_options["maxOffsetsPerTrigger"]) > 0
    assert (
        topic.write_options["kafka.bootstrap.servers"]
        == "one.example:9092,two.example:9092"
    )
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://one.example:9092")


def test_records_round_trip_through_kafka_rows(spark):
    sent = [(3, "1/null", '{"Name":"é"}', {"n": "2"}), (0, None, None, None)]
    schema = "msg_partition int, msg_key string, msg_value string, msg_headers map<string,string>"
    sent_df = spark.createDataFrame(sent, schema)
    kafka_df = to_kafka_rows(sent_df).withColumns(
        {
            "key": F.col("key").cast("binary"),
            "value": F.col("value").cast("binary"),
            "offset": F.lit(5).cast("bigint"),
            "timestamp": F.current_timestamp(),
        }
    )
    received_df = from_kafka_rows(kafka_df)
    assert received_df.select(sent_df.columns).collect() == sent
    assert received_df.select("msg_id").distinct().count() == 2
