"""Read and write the days topic, which holds one record per day."""

from pyspark.sql import DataFrame

from innclime.operators.days import filter_valid_days, unique_days
from innclime.operators.decode import decode, encode_days, is_ok
from innclime.operators.joins import join_null_safe
from innclime.schemas import DAY, DAY_COLUMNS
from innclime.sources.topics import Topic


def read_published_days(topic: Topic) -> DataFrame:
    """Return the topic's day records that decode successfully."""
    return (
        decode(topic.read(), DAY)
        .filter(is_ok())
        .select("msg_id", "msg_key", *DAY_COLUMNS)
    )


def publish_new_days(topic: Topic, readings: DataFrame) -> None:
    """Idempotently publish the distinct days in ``readings`` that are not yet in the topic."""
    published_days = filter_valid_days(read_published_days(topic))
    topic.append(
        encode_days(
            join_null_safe(unique_days(readings), published_days, DAY_COLUMNS, "anti")
        )
    )
