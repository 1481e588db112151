"""Compare an incoming batch with stored data for upserts and incremental inserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.operators.joins import apply_bloom_filter


def align_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join target and source, returning their rows as the structs ``old`` and ``new``.

    Both sides must have the same columns and at most one row per key. The join is null-safe.
    ``action`` is the upsert action for the key (``insert``, ``update`` or ``keep``), and
    ``merged`` is the resulting row.
    """
    row_struct = F.struct(*target.columns)
    old = target.select(row_struct.alias("old"))
    new = source.select(row_struct.alias("new"))
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "keep")
        .otherwise("update")
    )
    joined = old.join(
        new, F.expr(" and ".join(f"old.{k} <=> new.{k}" for k in keys)), "full"
    )
    return joined.withColumns({"action": action, "merged": F.coalesce("new", "old")})


def find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct incoming rows not already stored. Null equals null, and NaN equals NaN.

    Unlike an anti join, the aggregation collapses heavily duplicated rows before the shuffle.
    """
    stored = apply_bloom_filter(stored, incoming, incoming.columns)
    combined = incoming.withColumn("_stored", F.lit(False)).unionByName(
        stored.withColumn("_stored", F.lit(True))
    )
    deduplicated = combined.groupBy(incoming.columns).agg(
        F.bool_or("_stored").alias("_stored")
    )
    return deduplicated.filter(~F.col("_stored")).drop("_stored")
