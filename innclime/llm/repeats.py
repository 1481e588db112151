"""Remove windows that occur more than once in a corpus, by bucketing them on their minimisers.

Identical windows have the same minimiser, so each bucket can be processed independently:

1. List every run of windows that share a minimiser. Most runs have a unique minimiser and so cannot
   contain a repeat; their text is never shuffled.
2. Extract each remaining candidate run from its document as a single substring, called a *piece*.
3. In skewed buckets, deduplicate the pieces and split them again with a longer minimiser. The
   longest minimiser is the window itself, which leaves one piece per bucket.
4. Emit the *unique* windows of each bucket. Each has exactly one location, so nothing has to be
   joined back to the many occurrences of a heavily duplicated passage.
5. Remove from each document the candidate windows from step 2 that are not unique.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.llm.arrays import (
    Strings,
    group_offsets,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
    segment_sums,
    find_true_runs,
)
from innclime.llm.batches import (
    iter_chunk_slices,
    map_chunks,
    map_groups,
    find_duplicate_key_rows,
)
from innclime.llm.identity import DOCUMENT_KEYS, wrap_documents
from innclime.llm.minimisers import TextUnits, Windows
from innclime.operators.joins import join_null_safe, lookup_join
from innclime.sources.folders import materialize, scratch_scope

# Takes distinct pieces and their bucket indices, and returns the starts of the duplicate windows.
RepeatFinder = Callable[[Windows, TextUnits, np.ndarray], np.ndarray]

PIECES_PER_BUCKET = 1024

_RUN_SCHEMA = "doc_id bigint, checksum bigint, start bigint, n_windows bigint"
_PIECE_SCHEMA = "doc_id bigint, checksum bigint, start bigint, key bigint, text binary, copies bigint"
_REMOVAL_SCHEMA = (
    "n_units bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    windows: Windows,
    find: RepeatFinder,
    pieces_per_bucket: int,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove repeated windows from each document.

    Returns the original ``row``, its ``n_units``, the ``removed`` spans and the ``kept`` text.
    """
    wrapped_docs = wrap_documents(docs)
    texts = wrapped_docs.drop("row")
    with scratch_scope() as persist_result:
        runs = find_duplicate_key_rows(
            texts, partial(_list_runs, windows), f"{_RUN_SCHEMA}, key bigint"
        )
        candidates = materialize(_collect_runs_by_document(runs, "shared"))
        with_runs = join_null_safe(texts, candidates, DOCUMENT_KEYS)
        pieces = materialize(
            map_chunks(with_runs, partial(_extract_pieces, windows), _PIECE_SCHEMA)
        )
        buckets = _split_skewed_buckets(pieces, windows, pieces_per_bucket)
        unique_runs = map_groups(
            buckets, ["key"], partial(_find_unique_runs, windows, find), _RUN_SCHEMA
        )
        doc_runs = persist_result(
            join_null_safe(
                candidates,
                _collect_runs_by_document(unique_runs, "lone"),
                DOCUMENT_KEYS,
                "left",
            )
        )

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(
        text: pa.Array, candidate_runs: pa.Array, unique_runs: pa.Array
    ) -> pa.Array:
        results = []
        for chunk in iter_chunk_slices(text):
            units = windows.units(text[chunk])
            is_removed = _flag_repeated_units(
                windows, units, candidate_runs[chunk], unique_runs[chunk]
            )
            if whole_characters:
                is_removed = _expand_flags_to_characters(units, is_removed)
            results.append(_remove_units(units, is_removed))
        return pa.concat_arrays(results)

    joined = join_null_safe(wrapped_docs, doc_runs, DOCUMENT_KEYS, "left")
    return joined.select(
        "row", remove_spans("text", "shared", "lone").alias("cut")
    ).select("row", "cut.*")


def _collect_runs_by_document(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect runs per document. Repartitions first, as map-side aggregation won't shrink them."""
    run_list = F.collect_set(F.struct(*runs.drop(*DOCUMENT_KEYS).columns)).alias(
        output_col
    )
    return runs.repartition(*DOCUMENT_KEYS).groupBy(*DOCUMENT_KEYS).agg(run_list)


def _split_skewed_buckets(
    pieces: DataFrame, windows: Windows, max_pieces: int
) -> DataFrame:
    """Split oversized buckets so that each has at most ``max_pieces``, preserving all windows."""
    small_buckets = []
    for k in (max(windows.k, windows.length * 7 // 8), windows.length):
        skewed_keys = materialize(
            pieces.groupBy("key").count().filter(F.col("count") > max_pieces)
        )
        if skewed_keys.isEmpty():
            break
        with_counts = lookup_join(
            pieces,
            skewed_keys,
            ["key"],
            [*DOCUMENT_KEYS, "start"],
            "left",
            size="count",
        )
        small_buckets.append(with_counts.filter("count is null").drop("count"))
        deduplicated = _deduplicate_pieces(with_counts.filter("count is not null"))
        resplit = map_chunks(
            deduplicated,
            partial(_resplit_pieces, replace(windows, k=k)),
            _PIECE_SCHEMA,
            32 << 10,
        )
        pieces = materialize(_deduplicate_pieces(resplit))
    return reduce(DataFrame.unionByName, small_buckets, pieces)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Merge identical pieces. The location columns are only meaningful when ``copies`` is 1."""
    location_aggs = (F.min(name).alias(name) for name in (*DOCUMENT_KEYS, "start"))
    return pieces.groupBy("key", "text").agg(
        *location_aggs, F.sum("copies").alias("copies")
    )


def _list_runs(windows: Windows, docs: pa.RecordBatch) -> pa.RecordBatch:
    units = windows.units(docs["text"])
    runs, n_positions = windows.super_kmers(units)
    start = runs.start - units.offsets[runs.text]
    batch = _build_document_batch(
        docs, runs.text, start=start, n_windows=runs.n_windows, key=runs.key
    )
    # A run whose minimiser recurs may contain repeats, so emit it twice to keep it as a candidate.
    return pa.concat_batches([batch, batch.filter(n_positions > 1)])


def _extract_pieces(windows: Windows, docs: pa.RecordBatch) -> pa.RecordBatch:
    units = windows.units(docs["text"])
    runs = docs["shared"].flatten()
    return _build_document_batch(
        docs,
        offsets_to_parent_indices(docs["shared"].offsets.to_numpy()),
        start=runs.field("start"),
        key=runs.field("key"),
        text=windows.packed(units, *_locate_runs(docs["shared"], units)),
        copies=np.ones(len(runs), np.int64),
    )


def _resplit_pieces(windows: Windows, pieces: pa.RecordBatch) -> pa.RecordBatch:
    units = windows.units(pieces["text"])
    runs, _ = windows.super_kmers(units)
    return _build_document_batch(
        pieces,
        runs.text,
        start=pieces["start"].to_numpy()[runs.text]
        + runs.start
        - units.offsets[runs.text],
        key=runs.key,
        text=windows.packed(units, runs.start, runs.n_windows),
        copies=pieces["copies"].take(runs.text),
    )


def _find_unique_runs(
    windows: Windows, find: RepeatFinder, pieces: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that occur only once in their bucket, and hence in the corpus."""
    text_ids = pieces["text"].dictionary_encode().indices.to_numpy()
    is_unique_piece = np.bincount(text_ids, pieces["copies"].to_numpy()) == 1
    pieces = pieces.take(np.unique(text_ids, return_index=True)[1])
    bucket_offsets = group_offsets(pieces["key"].to_numpy())
    bucket_indices = offsets_to_parent_indices(bucket_offsets)
    bucket_has_unique = (segment_sums(is_unique_piece, bucket_offsets) > 0)[
        bucket_indices
    ]
    if not bucket_has_unique.any():
        return
    pieces = pieces.filter(bucket_has_unique)
    is_unique_piece = is_unique_piece[bucket_has_unique]

    units = windows.units(pieces["text"])
    is_unique_window = np.zeros(units.offsets[-1], bool)
    is_unique_window[
        expand_ranges(units.offsets[:-1], windows.counts(units) * is_unique_piece)
    ] = True
    is_unique_window[find(windows, units, bucket_indices[bucket_has_unique])] = False
    starts, ends = find_true_runs(is_unique_window, units.offsets)
    piece_indices = np.searchsorted(units.offsets, starts, side="right") - 1
    start = (
        pieces["start"].to_numpy()[piece_indices]
        + starts
        - units.offsets[piece_indices]
    )
    yield _build_document_batch(
        pieces, piece_indices, start=start, n_windows=ends - starts
    )


def _flag_repeated_units(
    windows: Windows, units: TextUnits, candidate_runs: pa.Array, unique_runs: pa.Array
) -> np.ndarray:
    """Return a mask of the units covered by a candidate window that is not unique."""
    flags = np.zeros(units.offsets[-1], bool)
    flags[expand_ranges(*_locate_runs(candidate_runs, units))] = True
    flags[expand_ranges(*_locate_runs(unique_runs, units))] = False
    _, run_ends = find_true_runs(flags, units.offsets)
    flags[expand_ranges(run_ends, np.full(len(run_ends), windows.length - 1))] = True
    return flags


def _expand_flags_to_characters(units: TextUnits, flags: np.ndarray) -> np.ndarray:
    """Expand byte-level flags to cover whole UTF-8 characters."""
    data = units.strings.data
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    while len(
        mismatches := continuations[flags[continuations] != flags[continuations - 1]]
    ):
        flags[mismatches] = flags[mismatches - 1] = True
    return flags


def _remove_units(units: TextUnits, is_removed: np.ndarray) -> pa.StructArray:
    starts, ends = find_true_runs(is_removed, units.offsets)
    span_offsets = np.searchsorted(starts, units.offsets)
    text_starts = units.offsets[offsets_to_parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    data, byte_offsets = units.strings
    removed_lengths = byte_offsets[ends] - byte_offsets[starts]
    kept_bytes = np.delete(data, expand_ranges(byte_offsets[starts], removed_lengths))
    kept_offsets = (
        byte_offsets[units.offsets] - lengths_to_offsets(removed_lengths)[span_offsets]
    )
    columns = {
        "n_units": np.diff(units.offsets),
        "removed": to_list_array(spans, span_offsets),
        "kept": Strings(kept_bytes, kept_offsets).to_arrow(),
    }
    return pa.record_batch(columns).to_struct_array()


def _locate_runs(runs: pa.ListArray, units: TextUnits) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start position in the flattened units, and its number of windows."""
    start, n_windows = (
        runs.flatten().field(name).to_numpy() for name in ("start", "n_windows")
    )
    text_starts = np.repeat(
        units.offsets[:-1], runs.value_lengths().fill_null(0).to_numpy()
    )
    return text_starts + start, n_windows


def _build_document_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, /, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in DOCUMENT_KEYS} | columns
    )
