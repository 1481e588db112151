"""Deduplication of repeated byte strings using sparse suffix arrays.

Equal strings have their minimiser at the same offset, so there is no need to sort every suffix of
the corpus. Only the suffixes at those *anchors* are sorted, per bucket, once forwards and once
backwards. A string that starts ``d`` bytes before its anchor is a duplicate if and only if another
anchor matches it for ``d`` bytes backwards and for the rest of its length forwards.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.llm.arrays import group_offsets
from innclime.llm.identity import unwrap_documents
from innclime.llm.minimisers import TextUnits, Windows
from innclime.llm.repeats import PIECES_PER_BUCKET, remove_repeats
from innclime.llm.suffix_sort import SuffixArray, sort_suffixes


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    pieces_per_bucket: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are read as UTF-8. All occurrences are removed, including overlapping ones within a
    document. Adds ``n_bytes``, the ``removed`` spans (zero-based ``start``, exclusive ``end``) and
    the ``kept`` bytes. With ``whole_characters``, spans are extended to character boundaries so
    that the output is valid UTF-8.

    A null text is empty. Duplicate rows count as repeats of each other, and a null ``doc_id`` is
    treated like any other ID. No rows are dropped; existing output columns are overwritten.
    """
    windows = Windows(length, k=max(length // 3, 1), of_words=False)
    deduped = remove_repeats(
        docs,
        windows,
        _find_repeats_by_suffix_array,
        pieces_per_bucket,
        whole_characters,
    )
    return unwrap_documents(
        deduped, n_bytes=F.col("n_units"), removed=F.col("removed"), kept=F.col("kept")
    )


def _find_repeats_by_suffix_array(
    windows: Windows, pieces: TextUnits, bucket: np.ndarray
) -> np.ndarray:
    data = pieces.strings.data
    runs = windows.anchored_runs(pieces)
    bucket_offsets = group_offsets(bucket[runs.text])
    run_ends = runs.start + runs.n_windows - 1 + windows.length
    forward = sort_suffixes(data, runs.anchor, run_ends - runs.anchor, bucket_offsets)
    reversed_anchors = len(data) - runs.anchor
    backward = sort_suffixes(
        data[::-1], reversed_anchors, runs.anchor - runs.start, bucket_offsets
    )

    repeats = []
    for offset in range(windows.length - windows.k + 1):
        keys = _prefix_group_ids(
            forward, windows.length - offset
        ) << 32 | _prefix_group_ids(backward, offset)
        order = np.argsort(keys)
        group_sizes = np.diff(group_offsets(keys[order]))
        repeats.append(
            runs.anchor[order[np.repeat(group_sizes > 1, group_sizes)]] - offset
        )
    return np.concatenate(repeats)


def _prefix_group_ids(suffixes: SuffixArray, length: int) -> np.ndarray:
    """Return a group ID for each suffix, grouping by bucket and the first ``length`` bytes."""
    group_ids = np.empty_like(suffixes.order)
    group_ids[suffixes.order] = np.cumsum(suffixes.common < length)
    return group_ids
