"""Cross-topic inspection: schema drift detection and SQL access to topic contents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.dates import parse_date_sql
from innclime.functions.members import (
    ascii_lower,
    expected_json_type,
    parse_json_members,
)
from innclime.functions.temperature import finite_or_null
from innclime.schemas import DAY, HOTEL, HOTEL_DAY, READING, WireFormat
from innclime.sources.folders import output_folder
from innclime.sources.tables import read_table, read_table_repartitioned
from innclime.sources.topics import FolderTopic
from innclime.sources.views import create_topic_view

_TOPICS = {
    "weather": ("weather_messages", READING),
    "hotels": ("hotel_messages", HOTEL),
    "days": ("day_messages", DAY),
    "output": ("published_messages", HOTEL_DAY),
}
_CALENDAR_DATE_SQL = f"{parse_date_sql('string(wthr_date)')} AS calendar_date"


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's observed fields to its schema, with first and last seen timestamps."""
    reports = (
        _detect_schema_drift(
            read_table_repartitioned(spark, data_dir, table), fields
        ).select(F.lit(topic).alias("topic"), "*")
        for topic, (table, fields) in _TOPICS.items()
    )
    return reduce(DataFrame.union, reports)


def topic_sql_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Create persistent SQL views over three topics, and summarise them from a new session.

    The views are ``<prefix>_weather``, ``<prefix>_days`` and ``<prefix>_output``. The default prefix
    is derived from the folder name. Without a metastore, only sessions in this process see them.
    """
    folder = output_folder(spark, out_dir) / "topics"
    prefix = prefix or f"topics_{folder.short_name()}"
    reader_session, topic_dfs = spark.newSession(), []
    for name in ("weather", "days", "output"):
        topic, (table, fields) = FolderTopic(folder / name), _TOPICS[name]
        create_topic_view(
            f"{prefix}_{name}", topic, fields, ["wthr_date"] if name == "output" else []
        )
        topic.mirror(
            read_table(spark, data_dir, table).join(topic.read(), "msg_id", "left_anti")
        )
        topic_dfs.append(
            reader_session.sql(
                f"SELECT * EXCEPT (wthr_date), :name AS topic, {_CALENDAR_DATE_SQL} FROM IDENTIFIER(:view)",
                args={"name": name, "view": f"{prefix}_{name}"},
            )
        )
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), topic_dfs)
    return records.groupBy("topic", "calendar_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("hotel_id").alias("n_hotels"),
        F.count(finite_or_null("avg_tmpr_c")).alias("n_measured"),
        F.avg(finite_or_null("avg_tmpr_c")).alias("avg_tmpr_c"),
    )


def _detect_schema_drift(messages: DataFrame, fields: WireFormat) -> DataFrame:
    """Report drift per field, pre-aggregating by observed schema since its cardinality is low."""
    members = parse_json_members(F.col("msg_value"))
    observed_schema = F.transform(members, lambda member: member.dropFields("value"))
    time_range_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    schema_counts = (
        messages.filter("msg_value is not null")
        .withColumns(dict.fromkeys(("first_seen", "last_seen"), F.col("arrived_at")))
        .groupBy(observed_schema.alias("shape"))
        .agg(F.count("*").alias("n"), *time_range_aggs)
    )
    expected_names = [field.name for field in fields]
    missing_names = F.array_except(F.lit(expected_names), "shape.name")
    missing_fields = F.transform(
        missing_names,
        lambda name: F.struct(name.alias("name"), F.lit("absent").alias("type")),
    )
    exploded_fields = schema_counts.select(
        "*", F.inline_outer(F.concat("shape", missing_fields))
    )

    name, json_type = F.col("name"), F.col("type")
    expected_types = F.map_from_arrays(
        F.lit(expected_names), F.lit([expected_json_type(field) for field in fields])
    )
    known_field_status = F.when(json_type.isin("null", "absent"), "missing")
    known_field_status = known_field_status.when(
        json_type == expected_types[name], "ok"
    ).otherwise("mistyped")
    status = (
        F.when(name.isNull(), "unreadable")
        .when(name.isin(expected_names), known_field_status)
        .when(
            ascii_lower(name).isin([expected.lower() for expected in expected_names]),
            "wrong_case",
        )
        .otherwise("unknown")
    )
    group_keys = (
        name.alias("field_name"),
        json_type.alias("json_type"),
        status.alias("status"),
    )
    return exploded_fields.groupBy(*group_keys).agg(
        F.sum("n").alias("n_messages"), *time_range_aggs
    )
