"""Deduplicate a record log by key, keeping the first or latest record by log position.

These use aggregations rather than windows, so each task reduces a hot key before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIXED_WIDTH = ("boolean", "int", "bigint", "double", "date", "timestamp")


def first_by_key(
    records: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from the record with the lowest ``msg_id`` per key, plus aggregates."""
    return _deduplicate_by_key(records, keys, columns, "min_by", extra_aggs)


def latest_by_key(
    records: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from the record with the highest ``msg_id`` per key, plus aggregates."""
    return _deduplicate_by_key(records, keys, columns, "max_by", extra_aggs)


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest message per key, dropping keys whose latest value is a tombstone (null).

    ``n_superseded`` counts the key's earlier messages.
    """
    columns = [column for column in messages.columns if column != "msg_key"]
    latest = latest_by_key(
        messages, ["msg_key"], columns, (F.count("*") - 1).alias("n_superseded")
    )
    return latest.filter(F.col("msg_value").isNotNull())


def _deduplicate_by_key(
    records: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_func: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Select one record per key with ``agg_func``.

    If all columns are fixed-width, they are aggregated individually so that Spark can use hash
    aggregation. A struct would force a sort aggregation.
    """
    grouped = records.groupBy(*keys)
    dtypes = dict(records.dtypes)
    if all(dtypes[column] in _FIXED_WIDTH for column in columns):
        return grouped.agg(
            *(F.expr(f"{agg_func}({c}, msg_id) as {c}") for c in columns), *extra_aggs
        )
    selected_record = F.expr(
        f"{agg_func}(struct({', '.join(columns)}), msg_id) as _chosen"
    )
    aggregated = grouped.agg(selected_record, *extra_aggs)
    return aggregated.select(*keys, "_chosen.*", *aggregated.columns[len(keys) + 1 :])
