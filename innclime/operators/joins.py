"""Skew-resistant joins.

Adaptive query execution splits join partitions by input size. The joins here are expensive because
of their output size: a hot cell multiplies its hotels by its days or readings. Each join checks
the size of its smaller side and picks one of two strategies.

* A small side is broadcast, and the other is distributed evenly regardless of the join key.
* Otherwise rows are counted per key, and skewed keys are split into salt buckets (the ``_lane``
  columns). A row's salt is a hash of its own columns, so it is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.operators.sizes import file_bytes, is_small_when_decoded, is_small
from innclime.session import ROWS_PER_SALT_BUCKET, task_count

# Caps the number of salted keys. Any key beyond the cap has under 1/4096 of the rows.
_MAX_SALTED_KEYS = 4096
_SALT_BUCKETS_PER_TASK = 8
_BLOOM_FILTER_SLOTS = 1 << 22
# Spark's default split size. A table with one split per task needs no repartitioning.
_SPLIT_BYTES = 128 << 20


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    keys_equal = F.expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    join_condition = keys_equal if condition is None else keys_equal & condition
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_bloom_matches(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag the rows whose key may be in ``build_df``, without shuffling ``df``.

    Each key sets two bits in a Bloom filter with a fixed number of 64-bit slots, which bounds the
    broadcast size. With 10 million keys, the false positive rate is under 1%.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    slot = f"pmod({key_hash}, {_BLOOM_FILTER_SLOTS})"
    bitmask = f"(1L << int({key_hash} >>> 58) | 1L << int({key_hash} >>> 52))"
    bloom_filter = build_df.groupBy(F.expr(f"{slot} as _slot")).agg(
        F.expr(f"bit_or({bitmask}) as _bits")
    )
    joined = df.join(F.broadcast(bloom_filter), F.expr(f"{slot} = _slot"), "left")
    return joined.selectExpr(
        *df.columns, f"({bitmask} & ~_bits) <=> 0 as {flag_column}"
    )


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` before an exact comparison. Rows that can match are never dropped."""
    return (
        flag_bloom_matches(df, build_df, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def cross_join_periods(
    df: DataFrame, periods: DataFrame, row_id: Sequence[str]
) -> DataFrame:
    """Cross join ``df`` with ``periods`` (days or months), for results that cover every period.

    The fan-out is bounded by the number of periods. Rows are hashed into salt buckets by
    ``row_id``, the periods are replicated to every bucket, and the two are joined on the bucket.
    Only one bucket is needed if ``periods`` is small enough to broadcast.
    """
    tasks = task_count(df.sparkSession)
    can_broadcast = is_small(periods)
    n_buckets = 1 if can_broadcast else _SALT_BUCKETS_PER_TASK * tasks
    salted = df.selectExpr(
        "*", f"pmod(hash({', '.join(row_id)}), {n_buckets}) as _lane"
    )
    replicated = periods.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1})) as _lane"
    )
    if can_broadcast:
        # Partition by a hash of the id, or Spark would reuse an earlier, since coalesced shuffle.
        repartitioned = salted.repartition(tasks, F.xxhash64(*row_id))
        return repartitioned.join(F.broadcast(replicated), "_lane").drop("_lane")
    return _join_with_fixed_partitions(salted, replicated, ["_lane"]).drop("_lane")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Inner join on non-null keys, for outputs much larger than the inputs.

    Skewed keys on the left are salted by ``left_id``. Also pass ``right_id`` if the right side can
    have unbounded rows per key. ``tasks`` overrides the default number of tasks.
    """
    if is_small(left) and is_small_when_decoded(left):
        tasks = tasks or task_count(left.sparkSession)
        has_enough_splits = right_id and file_bytes(right) >= tasks * _SPLIT_BYTES
        # Sums of doubles can differ on task retry, so they must not be in the partitioning key.
        stable_columns = [name for name, dtype in right.dtypes if "double" not in dtype]
        partition_key = F.xxhash64(*keys, *right_id, *stable_columns)
        partitioned = (
            right if has_enough_splits else right.repartition(tasks, partition_key)
        )
        return F.broadcast(left).join(partitioned, list(keys))
    return salted_fan_out_join(left, right, keys, left_id, right_id, tasks)


def salted_fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Run ``fan_out_join`` as a salted shuffle join.

    One task produces all matches for a left row, unless its key is also salted on the right.
    """
    left_skew = _find_skewed_keys(left, keys)
    right_skew = _find_skewed_keys(right, keys) if right_id else None
    left, right = _salt_join_inputs(left, right, keys, left_skew, left_id, "_left_lane")
    right, left = _salt_join_inputs(
        right, left, keys, right_skew, right_id, "_right_lane"
    )
    skew_by_column = {"_left_lane": left_skew, "_right_lane": right_skew}
    # Spark drops a constant salt from the join keys, and would then shuffle both sides again.
    salt_columns = [
        column
        for column, skewed_keys in skew_by_column.items()
        if skewed_keys is not None
    ]
    return _join_with_fixed_partitions(left, right, [*keys, *salt_columns], tasks).drop(
        *skew_by_column
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Skewed keys are salted by ``row_id``. If a column of ``lookup_df`` already holds the number of
    ``df`` rows per key, pass its name as ``size`` to avoid counting them.
    """
    if is_small(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return salted_lookup_join(df, lookup_df, keys, row_id, how, size)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Run ``lookup_join`` without broadcasting, for lookup tables known to grow with ``df``."""
    skewed_keys = (
        _find_skewed_keys(lookup_df, keys, size)
        if size
        else _find_skewed_keys(df, keys)
    )
    salted, replicated = _salt_join_inputs(
        df, lookup_df, keys, skewed_keys, row_id, "_lane"
    )
    return join_null_safe(salted, replicated, [*keys, "_lane"], how).drop("_lane")


def _find_skewed_keys(
    df: DataFrame, keys: Sequence[str], size: str | None = None
) -> DataFrame | None:
    """Return the most skewed keys with their salt bucket count ``_lanes``, or None if no skew.

    The small result is collected once, so that both sides of the join are salted consistently.
    """
    spark = df.sparkSession
    rows_per_bucket = ROWS_PER_SALT_BUCKET.of(spark)
    max_buckets = _SALT_BUCKETS_PER_TASK * task_count(spark)
    key_counts, n_rows = (
        (df, F.col(size)) if size else (df.groupBy(*keys).count(), F.col("count"))
    )
    skewed_keys = (
        key_counts.filter(n_rows > rows_per_bucket)
        .orderBy(n_rows.desc())
        .limit(_MAX_SALTED_KEYS)
        .select(
            *keys,
            F.least(F.ceil(n_rows / rows_per_bucket), F.lit(max_buckets)).alias(
                "_lanes"
            ),
        )
        .toArrow()
    )
    return spark.createDataFrame(skewed_keys) if skewed_keys.num_rows else None


def _salt_join_inputs(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None,
    row_id: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Hash each ``skewed_df`` row to one salt bucket of its key; replicate ``other_df`` to all."""
    if skewed_keys is None:
        return skewed_df.withColumn(salt_column, F.lit(0)), other_df.withColumn(
            salt_column, F.lit(0)
        )
    n_buckets = F.coalesce("_lanes", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(df, F.broadcast(skewed_keys), keys, "left")
        return joined.select(*df.columns, salt.alias(salt_column))

    return (
        with_salt(skewed_df, F.pmod(F.xxhash64(*row_id), n_buckets)),
        with_salt(other_df, F.explode(F.sequence(F.lit(0), n_buckets - 1))),
    )


def _join_with_fixed_partitions(
    left: DataFrame, right: DataFrame, keys: list[str], tasks: int | None = None
) -> DataFrame:
    """Sort-merge join with a fixed partition count, so Spark does not coalesce small inputs."""
    tasks = tasks or task_count(left.sparkSession)
    return left.repartition(tasks, *keys).join(
        right.repartition(tasks, *keys).hint("merge"), keys
    )
