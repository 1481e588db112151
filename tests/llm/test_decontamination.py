"""Test benchmark decontamination on injected items, and SimHash against a Python reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from innclime.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    mark_contaminated,
)
from innclime.llm.simhash import HammingBlocks, window_fingerprints
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    sort_rows,
    with_edge_case_rows,
)

BENCHMARK_ITEMS = [generate_text(n, n) for n in (8, 14, 33, 59)]


def make_benchmark_df(spark, texts):
    return spark.createDataFrame([*enumerate(texts)] * 2, "item_id bigint, text string")


def similarity(a: str, b: str) -> float:
    x, y = (
        Counter(map(" ".join, zip(*(t.split()[i:] for i in range(5))))) for t in (a, b)
    )
    intersection, union = (
        sum(len(s) * n for s, n in counts.items()) for counts in (x & y, x | y)
    )
    return intersection / union


def test_detects_contamination_at_any_offset_and_keeps_clean_documents(spark):
    injected = [
        (item, offset)
        for item in range(len(BENCHMARK_ITEMS))
        for offset in (0, 1, 2, 3, 40_000)
    ]
    texts = [
        f"{generate_text(0, offset)} {BENCHMARK_ITEMS[i].upper()}, {generate_text(1, offset % 3)}"
        for i, offset in injected
    ]
    words = BENCHMARK_ITEMS[-1].replace(".", "").split()
    near_duplicate = " ".join([*words[:-2], "other", words[-1]])
    non_matches = [
        " ".join(words[:35]),
        " ".join(reversed(words)),
        "too short to count",
    ]
    rows = with_edge_case_rows([*texts, near_duplicate, *non_matches])
    docs = make_documents_df(spark, rows)
    matches_df = find_benchmark_matches(
        docs,
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, None, "", "too short to count"]),
    )

    matches = [[(item, offset, 1.0)] for item, offset in injected]
    matches.append(
        [(len(BENCHMARK_ITEMS) - 1, 0, similarity(near_duplicate, " ".join(words)))]
    )
    expected = [
        (doc_id, doc_matches)
        for (doc_id, _), doc_matches in zip(rows, matches + [[]] * len(rows))
    ]
    marked = mark_contaminated(docs, matches_df).collect()
    assert sort_rows(
        [(r.doc_id, [*map(tuple, r.matches)]) for r in marked]
    ) == sort_rows(expected)
    assert all(row.contaminated == bool(row.matches) for row in marked)
    clean_df = drop_contaminated(docs, matches_df)
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        rows[len(matches) :]
    )


def test_finds_matches_when_index_exceeds_broadcast_limit(spark):
    items = [generate_text(seed, 5 + seed % 2) for seed in range(6)]
    docs = make_documents_df(
        spark, [(i, f"{generate_text(9, i)} {item}") for i, item in enumerate(items)]
    )
    result = find_benchmark_matches(
        docs, make_benchmark_df(spark, items), keys_per_broadcast=400
    ).collect()
    assert {row.doc_id: row.matches[0].item_id for row in result} == {
        i: i for i in range(6)
    }


def test_returns_best_match_per_item_id_with_duplicate_texts_and_ids(spark):
    items = [
        (1, BENCHMARK_ITEMS[0]),
        (2, BENCHMARK_ITEMS[0].upper()),
        (None, BENCHMARK_ITEMS[0]),
        (2, generate_text(5, 8)),
    ]
    docs = make_documents_df(
        spark, [(7, f"{generate_text(5, 8)} {BENCHMARK_ITEMS[0]}")]
    )
    (row,) = find_benchmark_matches(
        docs, spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert [*map(tuple, row.matches)] == [(None, 8, 1.0), (1, 8, 1.0), (2, 0, 1.0)]


def test_empty_input_returns_no_matches(spark):
    assert (
        find_benchmark_matches(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS[:1])
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            make_documents_df(spark, [(1, BENCHMARK_ITEMS[0])]),
            make_benchmark_df(spark, []),
        ).collect()
        == []
    )


def test_fingerprint_is_bitwise_majority_of_window_hashes(spark):
    words_df = spark.createDataFrame(
        [(generate_text(1, 70).split(),)], "words array<string>"
    )
    hashes = [
        row[0]
        for row in words_df.select(F.explode("words"))
        .select(F.xxhash64("col"))
        .collect()
    ]

    def compute_simhash(window: list[int]) -> int:
        bit_counts = [
            sum(word_hash >> bit & 1 for word_hash in window) for bit in range(64)
        ]
        return sum(
            (2 * count > len(window)) << bit for bit, count in enumerate(bit_counts)
        )

    expected = [
        (i, n, compute_simhash(hashes[i : i + n]))
        for n in (5, 63)
        for i in range(0, 71 - n, 3)
    ]
    windows = window_fingerprints(words_df, [5, 63], 3).collect()
    assert sort_rows(
        [(i, n, bits % 2**64) for _, i, n, bits in windows]
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "blocks", [HammingBlocks(), HammingBlocks(5, 3), HammingBlocks(3, 4)]
)
def test_block_keys_match_all_fingerprints_within_hamming_radius(spark, blocks):
    rng = random.Random(0)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), blocks.radius))
        for _ in range(500)
    ]
    base_hash = rng.getrandbits(64)
    schema = "size int, fingerprint bigint"
    probes = spark.createDataFrame(
        [(5, (base_hash ^ mask) - 2**63) for mask in flip_masks], schema
    )
    index = blocks.index_keys(spark.createDataFrame([(5, base_hash - 2**63)], schema))
    matches = blocks.probe_keys(probes).join(index, "key", "semi")
    assert matches.select("fingerprint").distinct().count() == len({*flip_masks})
    first_matches = matches.filter(
        blocks.meet_first(F.col("key"), F.col("fingerprint"), F.lit(base_hash - 2**63))
    )
    assert sort_rows(first_matches.select(probes.columns).collect()) == sort_rows(
        probes.collect()
    )
