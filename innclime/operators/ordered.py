"""Running totals and lagged values over ordered groups of any size.

A plain window sorts a whole group in one task. ``split_hot_groups`` instead range-partitions large
groups into consecutive chunks. Each chunk is scanned independently, starting from a carry-in row
that aggregates the preceding chunks. The result matches a plain window for any chunk boundaries.

The order columns must be numeric, non-null, and together unique within a group.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from innclime.operators.sizes import is_small
from innclime.session import ROWS_PER_CHUNK, task_count

_IS_SPLIT_COLUMN = "_is_split"
_PIECE_COLUMN = "_piece"
_PIECES_PER_TASK = 8
# The product of these two bounds the size of the sample used to choose range boundaries.
_MAX_PIECES = 8192
_SAMPLES_PER_PIECE = 16


def split_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Assign chunk IDs to the rows of any group that is too large for one task.

    The key and order columns are sampled eagerly. If ``df`` is expensive to compute, pass a
    cheaper DataFrame with the same distribution as ``like``. The chunk IDs are valid for any
    subset of a group, so a later scan may partition by additional keys.
    """
    group_hash = F.xxhash64(F.lit(0), *keys).alias("group")
    sample_source = df if like is None else like
    sort_keys = sample_source.select(group_hash, *order_by)
    boundaries = [] if is_small(sample_source) else _choose_range_boundaries(sort_keys)
    if not boundaries:
        return df
    boundaries_json = F.lit(json.dumps([boundary.asDict() for boundary in boundaries]))
    sorted_boundaries = F.from_json(boundaries_json, ArrayType(sort_keys.schema))
    is_split = group_hash.isin({boundary.group for boundary in boundaries})
    chunked = df.withColumns(
        {
            _IS_SPLIT_COLUMN: is_split,
            _PIECE_COLUMN: F.lit(0),
            "_at": F.struct(group_hash, *order_by),
        }
    )
    # A row's chunk ID is the number of boundaries at or before it, found by binary search.
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_id = F.col(_PIECE_COLUMN) + (1 << bit)
        can_advance = F.col(_IS_SPLIT_COLUMN) & (
            F.get(sorted_boundaries, candidate_id - 1) <= F.col("_at")
        )
        chunked = chunked.withColumn(
            _PIECE_COLUMN,
            F.when(can_advance, candidate_id).otherwise(F.col(_PIECE_COLUMN)),
        )
    return chunked.drop("_at")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``totals``, add the column's cumulative sum within the group."""
    value_columns = set(totals.values())
    preceding_chunks = _piece_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = [
        F.sum(F.sum(c)).over(preceding_chunks).alias(c) for c in sorted(value_columns)
    ]
    scan_input, window = _with_carry_in_rows(df, keys, order_by, carry_in)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {name: F.sum(c).over(cumulative_window) for name, c in totals.items()}
    return scan_input.withColumns(sums).filter(F.col(order_by[0]).isNotNull())


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add the structs ``current`` and ``previous``, with ``columns`` from this and the prior row.

    ``previous`` is null in the first row of a group.
    """
    carry_in = (
        F.lag(F.max_by("current", F.struct(*order_by)))
        .over(_piece_window(keys))
        .alias("current")
    )
    df = df.withColumn("current", F.struct(*columns))
    scan_input, window = _with_carry_in_rows(df, keys, order_by, [carry_in])
    previous = F.lag("current").over(window)
    return scan_input.withColumn("previous", previous).filter(
        F.col(order_by[0]).isNotNull()
    )


def _choose_range_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Sample evenly spaced boundaries, keeping those whose group fills the preceding chunk."""
    spark = sort_keys.sparkSession
    n_rows = sort_keys.count()
    target_chunks = min(
        n_rows // ROWS_PER_CHUNK.of(spark), _PIECES_PER_TASK * task_count(spark)
    )
    n_chunks = min(target_chunks, _MAX_PIECES)
    if n_chunks < 2:
        return []
    fraction = min(1.0, n_chunks * _SAMPLES_PER_PIECE / n_rows)
    sample = sorted(sort_keys.sample(fraction, seed=0).collect())
    candidates = sample[:: max(1, len(sample) // n_chunks)]
    return [
        boundary
        for prev, boundary in pairwise(candidates)
        if prev.group == boundary.group
    ]


def _piece_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_PIECE_COLUMN)


def _with_carry_in_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry_in: Sequence[Column],
) -> tuple[DataFrame, WindowSpec]:
    """Return the scan input and window. Carry-in rows have null order columns and sort first."""
    if _PIECE_COLUMN not in df.columns:
        return df, Window.partitionBy(*keys).orderBy(*order_by)
    carry_in_rows = (
        df.filter(_IS_SPLIT_COLUMN).groupBy(*keys, _PIECE_COLUMN).agg(*carry_in)
    )
    window = Window.partitionBy(*keys, _PIECE_COLUMN).orderBy(*order_by)
    return df.unionByName(carry_in_rows, allowMissingColumns=True), window
