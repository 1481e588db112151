"""Deduplication of repeated word sequences using super-k-mer partitioning.

Consecutive windows that share a minimiser are shuffled to its bucket as one packed string, as in
k-mer counters (Deorowicz et al., "KMC 2", 2015). Each bucket is then unpacked and sorted to get an
exact count for every window.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.llm.arrays import group_offsets, expand_ranges
from innclime.llm.identity import unwrap_documents
from innclime.llm.minimisers import TextUnits, Windows
from innclime.llm.repeats import PIECES_PER_BUCKET, remove_repeats


def remove_repeated_words(
    docs: DataFrame, window: int = 35, pieces_per_bucket: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within a document. Adds ``n_words``, the ``removed`` word spans (zero-based ``start``,
    exclusive ``end``), and the ``kept`` words joined by single spaces.

    A null text has no words. Duplicate rows count as repeats of each other, and a null ``doc_id``
    is treated like any other ID. No rows are dropped; existing output columns are overwritten.
    """
    windows = Windows(window, k=max(window // 4, 1), of_words=True)
    deduped = remove_repeats(docs, windows, _find_repeats_by_sorting, pieces_per_bucket)
    text = F.rtrim(F.col("kept").cast("string"))
    return unwrap_documents(
        deduped, n_words=F.col("n_units"), removed=F.col("removed"), kept=text
    )


def _find_repeats_by_sorting(
    windows: Windows, pieces: TextUnits, bucket: np.ndarray
) -> np.ndarray:
    """Find duplicate windows by sorting their word ID sequences, a few buckets at a time."""
    _, word_ids = pieces.strings.distinct()
    window_view = sliding_window_view(word_ids, windows.length)
    counts = windows.counts(pieces)
    starts = expand_ranges(pieces.offsets[:-1], counts)
    repeats = []
    for batch_starts in np.split(
        starts, group_offsets(np.repeat(bucket // 32, counts))[1:-1]
    ):
        keys = (
            window_view[batch_starts]
            .view(f"V{word_ids.itemsize * windows.length}")
            .ravel()
        )
        order = keys.argsort()
        group_sizes = np.diff(group_offsets(keys[order]))
        repeats.append(batch_starts[order][np.repeat(group_sizes > 1, group_sizes)])
    return np.concatenate(repeats)
