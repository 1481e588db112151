"""SimHash fingerprints of word windows and join keys for near-duplicate search, in pure Spark SQL.

Each fingerprint bit is a majority vote of that bit across the window's word hashes. The 64 vote
counters are packed into eight longs, one counter per byte, so each word costs eight additions in
generated code.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sizes are odd to avoid tied votes, and below 64 so that no counter overflows its byte.
WINDOW_SIZES = (5, 7, 11, 15, 21, 29, 39, 51, 63)

_ONE_PER_BYTE = 0x0101010101010101
# Counters are offset so that this bit is set if and only if most votes are 1.
_MAJORITY_BIT = 6


def window_fingerprints(df: DataFrame, sizes: Sequence[int], stride: int) -> DataFrame:
    """Explode ``words`` into one row per window, adding ``start``, ``size`` and ``fingerprint``.

    A window of each size starts at every multiple of ``stride``. Windows with the same start are
    nested, so each one reuses the counts of the next smaller window.
    """
    hashed = df.select(
        "*", F.transform("words", lambda word: F.xxhash64(word)).alias("h")
    )
    last_start = f"size(h) - {min(sizes)}"
    windows = hashed.selectExpr(
        "*",
        f"explode(if({last_start} < 0, null, sequence(0, {last_start}, {stride}))) as start",
    )
    counts, prev_size = [f"{_ONE_PER_BYTE << _MAJORITY_BIT}L"] * 8, 0
    for size in sorted(sizes):
        word_hashes = [
            f"coalesce(get(h, start + {i}), 0L)" for i in range(prev_size, size)
        ]
        offset = ((size + 1) // 2 - (prev_size + 1) // 2) * _ONE_PER_BYTE
        votes = (
            [f"({h} >>> {lane} & {_ONE_PER_BYTE}L)" for h in word_hashes]
            for lane in range(8)
        )
        totals = [
            f"({count} - {offset}L + {' + '.join(new)})"
            for count, new in zip(counts, votes)
        ]
        bits = (
            f"(({total} >>> {_MAJORITY_BIT} & {_ONE_PER_BYTE}L) << {lane})"
            for lane, total in enumerate(totals)
        )
        counts, prev_size = [f"count_{lane}" for lane in range(8)], size
        columns = {f"of_{size}": " | ".join(bits), **dict(zip(counts, totals))}
        windows = windows.withColumns(
            {name: F.expr(sql) for name, sql in columns.items()}
        )
        # A generator forces a new Java method. A single method for all sizes is too large to JIT.
        windows = windows.selectExpr("inline(array(struct(*)))")

    stack_args = ", ".join(f"{size}, of_{size}" for size in sizes)
    stack_expr = f"stack({len(sizes)}, {stack_args}) as (size, fingerprint)"
    stacked = windows.selectExpr(
        *df.columns, "start", "size(h) - start as room", stack_expr
    )
    return stacked.filter("size <= room").drop("room")


@dataclass(frozen=True)
class HammingBlocks:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    If two fingerprints differ in at most ``radius`` bits, one of their ``n_blocks`` blocks differs
    in at most ``radius // n_blocks``. So a probe key matches an index key for every such pair.
    """

    radius: int = 7
    n_blocks: int = 4

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.n_blocks <= 16:
            raise ValueError("Expected a radius of 0 or more, and 2 to 16 blocks")

    def probe_keys(self, windows: DataFrame) -> DataFrame:
        """Return one row per window and block, with a ``key`` of size, block index and bits."""
        blocks = windows.withColumn("block", F.explode(F.lit([*range(self.n_blocks)])))
        prefix = f"bigint(size * {self.n_blocks} + block) << {self._width()}"
        bits = f"fingerprint >>> block * {self._width()} & {(1 << self._width()) - 1}L"
        return blocks.withColumn("key", F.expr(f"({prefix}) | ({bits})")).drop("block")

    def index_keys(self, windows: DataFrame) -> DataFrame:
        """Expand ``probe_keys`` to every key within the per-block Hamming radius."""
        neighbour_key = F.col("key").bitwiseXOR(F.col("flips"))
        expanded = self.probe_keys(windows).withColumn(
            "flips", F.explode(F.lit(self._flips()))
        )
        return expanded.withColumn("key", neighbour_key).drop("flips")

    def keys_per_window(self) -> int:
        """Return the number of rows that ``index_keys`` emits per window."""
        return self.n_blocks * len(self._flips())

    def are_close(self, a: Column, b: Column) -> Column:
        """Check whether two fingerprints are within the Hamming radius."""
        return F.bit_count(a.bitwiseXOR(b)) <= self.radius

    def meet_first(self, key: Column, a: Column, b: Column) -> Column:
        """Check whether the join key belongs to the first matching block of two fingerprints."""
        width, diff_bits = self._width(), a.bitwiseXOR(b)

        def matches(block: int) -> Column:
            bits = F.shiftrightunsigned(diff_bits, block * width).bitwiseAND(
                (1 << width) - 1
            )
            return F.bit_count(bits) <= self.radius // self.n_blocks

        first_match = F.coalesce(
            *(F.when(matches(block), block) for block in range(self.n_blocks))
        )
        return F.shiftright(key, width) % self.n_blocks == first_match

    def _width(self) -> int:
        return 64 // self.n_blocks

    def _flips(self) -> list[int]:
        bits = [1 << bit for bit in range(self._width())]
        distances = range(self.radius // self.n_blocks + 1)
        return [
            sum(flipped)
            for distance in distances
            for flipped in combinations(bits, distance)
        ]
