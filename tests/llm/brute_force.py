"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations, groupby


def remove_repeated_spans(sequences: list, window_size: int) -> list[tuple[list, list]]:
    """Return the removed spans and the remaining elements of each sequence."""
    all_ngrams = [
        [s[i : i + window_size] for i in range(len(s) - window_size + 1)]
        for s in sequences
    ]
    counts = Counter(ngram for ngrams in all_ngrams for ngram in ngrams)
    results = []
    for sequence, ngrams in zip(sequences, all_ngrams):
        removed = [False] * len(sequence)
        for start in (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1):
            removed[start : start + window_size] = [True] * window_size
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(removed)), removed.__getitem__)
            if is_removed
        ]
        remaining = [
            element for element, is_removed in zip(sequence, removed) if not is_removed
        ]
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (id, shingle count, component) for each (id, text) row by comparing all pairs."""
    shingle_sets = [(doc_id, _shingle_set(text, shingle_size)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if (overlap := len(x & y)) and 100 * overlap >= threshold_pct * len(x | y)
    ]
    components = connected_components([doc_id for doc_id, _ in docs_with_id], edges)
    return [
        (doc_id, len(shingles), components.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def _shingle_set(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }
