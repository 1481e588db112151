"""Detect benchmark contamination in documents using only Spark SQL functions.

1. Each item is assigned the largest window size that fits inside it at any document offset, and is
   indexed by the SimHash of each of its windows of that size.
2. Documents are fingerprinted with the same window sizes. Hamming blocks find every document window
   within the radius of an item window. An exact copy of an item always has one at distance 0.
3. Each hit implies a start offset for the item. The item-length passage at that offset is verified
   against the item by exact weighted Jaccard similarity over shingles.

Matching runs inside the task that scans the document. Candidates, whose count grows with corpus
size times benchmark size, are never stored or shuffled; only verified matches are.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.llm.batches import sanitized_text
from innclime.llm.identity import DOCUMENT_KEYS, wrap_documents, unwrap_documents
from innclime.llm.simhash import WINDOW_SIZES, HammingBlocks, window_fingerprints
from innclime.operators.joins import join_null_safe, lookup_join
from innclime.sources.folders import materialize, scratch_scope

_MAX_STRIDE = 4
# Approximate broadcast size of one index key, expressed in bytes of shingles.
_BYTES_PER_KEY = 64


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    blocks: HammingBlocks = HammingBlocks(),
    keys_per_broadcast: int = 4_000_000,
) -> DataFrame:
    """Find documents that contain a benchmark item (``item_id``, ``text``), with their ``matches``.

    Each match has the ``item_id``, the zero-based word offset ``start`` of the best passage, and
    its ``similarity``: the weighted Jaccard index of the shingles, each weighted by its length
    times its occurrence count. Words are lowercased runs of letters and digits, so punctuation and
    whitespace are ignored. Exact copies are always found; an edited copy is found only if one of
    its windows stays within the Hamming radius.

    Items with fewer than five words, including null items, are too common to count and never match.
    Null texts never match either. Duplicate items count once, and null ids are treated like any
    other id. If the index and shingles exceed the size of ``keys_per_broadcast`` keys, the
    benchmark is split into shards that are searched sequentially, so only one is in use at a time.
    """
    texts = wrap_documents(docs).drop("row")
    items = benchmark.select(
        "item_id", _words(sanitized_text()).alias("words")
    ).distinct()
    items = items.withColumns({"item": F.xxhash64("words"), "n_words": F.size("words")})
    with scratch_scope() as persist_result:
        items = materialize(items.filter(F.col("n_words") >= WINDOW_SIZES[0]))
        shingled = items.withColumn(
            "shingles", _build_shingles(F.col("words"), shingle_words)
        )
        shards = _find_candidate_passages(
            texts, shingled.drop("item_id").distinct(), blocks, keys_per_broadcast
        )
        verified = (
            materialize(_verified(shard, shingle_words, threshold)) for shard in shards
        )
        item_ids = items.select("item", "item_id")
        matches = lookup_join(
            reduce(DataFrame.union, verified),
            item_ids,
            ["item"],
            [*DOCUMENT_KEYS, "start"],
        )
        rank_key = F.struct("similarity", (-F.col("start")).alias("earliness"))
        best_matches = matches.groupBy(*DOCUMENT_KEYS, "item_id").agg(
            F.max(rank_key).alias("best")
        )
        match = F.struct(
            "item_id", (-F.col("best.earliness")).alias("start"), "best.similarity"
        )
        by_document = best_matches.groupBy(*DOCUMENT_KEYS)
        return persist_result(
            by_document.agg(F.sort_array(F.collect_list(match)).alias("matches"))
        )


def mark_contaminated(docs: DataFrame, benchmark_matches: DataFrame) -> DataFrame:
    """Add or overwrite ``contaminated`` and ``matches`` using ``find_benchmark_matches`` output."""
    joined = join_null_safe(
        wrap_documents(docs), benchmark_matches, DOCUMENT_KEYS, "left"
    )
    matches = F.col("matches")
    return unwrap_documents(
        joined, contaminated=matches.isNotNull(), matches=F.coalesce(matches, F.array())
    )


def drop_contaminated(docs: DataFrame, benchmark_matches: DataFrame) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``, leaving all columns unchanged."""
    return unwrap_documents(
        join_null_safe(wrap_documents(docs), benchmark_matches, DOCUMENT_KEYS, "anti")
    )


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, blocks: HammingBlocks, keys_per_broadcast: int
) -> Iterator[DataFrame]:
    """Yield each benchmark shard's candidates: a ``passage``, an ``item`` and its ``shingles``."""
    items = materialize(items)
    n_bytes = F.sum(F.octet_length(F.array_join("shingles", "")))
    length_stats = items.groupBy("n_words").agg(F.count("*"), n_bytes).collect()
    length_counts = {n_words: count for n_words, count, _ in length_stats}
    stride = min(
        _MAX_STRIDE, min(length_counts, default=WINDOW_SIZES[-1]) - WINDOW_SIZES[0] + 1
    )
    size_by_length = {
        n: max(size for size in WINDOW_SIZES if size + stride - 1 <= n)
        for n in length_counts
    }
    sizes = sorted({*size_by_length.values()}) or WINDOW_SIZES[:1]
    n_windows = sum(
        count * (n - size_by_length[n] + 1) for n, count in length_counts.items()
    )
    size_in_keys = (
        n_windows * blocks.keys_per_window()
        + sum(row[2] for row in length_stats) / _BYTES_PER_KEY
    )
    n_shards = max(math.ceil(size_in_keys / keys_per_broadcast), 1)

    window_size = F.array_max(
        F.filter(F.lit([*sizes]), lambda s: s + stride - 1 <= F.col("n_words"))
    )
    item_windows = window_fingerprints(items.drop("shingles"), sizes, 1)
    item_windows = materialize(
        item_windows.filter(F.col("size") == window_size).drop("words")
    )
    words = texts.select(*DOCUMENT_KEYS, _words(F.col("text")).alias("words"))
    probes = blocks.probe_keys(window_fingerprints(words, sizes, stride))

    for shard in range(n_shards):
        in_shard = F.pmod("item", F.lit(n_shards)) == shard
        index = blocks.index_keys(item_windows.filter(in_shard))
        index = index.selectExpr(
            "key", "item", "n_words", "start as lead", "fingerprint as known"
        )
        collisions = probes.join(F.broadcast(index), "key")
        pair = F.col("fingerprint"), F.col("known")
        hits = collisions.filter(
            blocks.are_close(*pair) & blocks.meet_first(F.col("key"), *pair)
        )
        start = F.greatest(F.col("start") - F.col("lead"), F.lit(0))
        passage = F.slice("words", start + 1, "n_words").alias("passage")
        passages = hits.select(*DOCUMENT_KEYS, "item", start.alias("start"), passage)
        yield passages.join(
            F.broadcast(items.filter(in_shard).select("item", "shingles")), "item"
        )


def _verified(candidates: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return the candidates that meet the threshold, with their ``similarity``."""
    shingled = candidates.withColumn(
        "passage", _build_shingles(F.col("passage"), shingle_words)
    )
    similarity = _weighted_jaccard(F.col("passage"), F.col("shingles"))
    # Use a generator: a row filter would be pushed down and recompute the shingles for every use.
    filtered_similarity = F.explode(
        F.filter(F.array(similarity), lambda value: value >= threshold)
    )
    return shingled.select(
        *DOCUMENT_KEYS, "item", "start", filtered_similarity.alias("similarity")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _build_shingles(words: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, size), " ")
    )


def _weighted_jaccard(a: Column, b: Column) -> Column:
    def add_intersection_weight(acc: Column, shingle: Column) -> Column:
        occurrences = (
            F.size(side) - F.size(F.array_remove(side, shingle)) for side in (a, b)
        )
        return acc + F.length(shingle) * F.least(*occurrences)

    def divide_by_union(intersection: Column) -> Column:
        return intersection / (
            F.length(F.array_join(F.concat(a, b), "")) - intersection
        )

    return F.aggregate(
        F.array_intersect(a, b), F.lit(0), add_intersection_weight, divide_by_union
    )
