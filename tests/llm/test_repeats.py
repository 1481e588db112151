"""Test suffix-array and substring deduplication against brute-force window counting."""

import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from innclime.llm.substring_dedup import remove_repeated_words
from innclime.llm.suffix_dedup import remove_repeated_bytes
from innclime.llm.suffix_sort import sort_suffixes
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    sort_rows,
    with_edge_case_rows,
)

PASSAGE = generate_text(1, 70)
TEXTS = [
    *(
        f"{generate_text(10 + i, 20)} {PASSAGE} {generate_text(50 + i, i)}"
        for i in range(12)
    ),
    *(apply_random_edits(generate_text(2, 300), i, 3) for i in range(6)),
    *(f"x{n} {' '.join(generate_text(3, 40).split()[:n])} y{n}" for n in (34, 35, 36)),
    *(
        f"{chr(n - 134)}{generate_text(4, 60, 'ab cd ef gh')[:n]}{chr(n - 134)}"
        for n in (199, 200, 201)
    ),
    generate_text(5, 50) + " once more: " + generate_text(5, 50).replace(" ", " \n"),
    "a" * 200,
    "b" * 201,
    "ha " * 2000,
    generate_text(6, 60_000) + " " + PASSAGE,
    "é" + generate_text(7, 50) + "é",
    "ĩ" + generate_text(7, 50) + "è",
]


def assert_bytes_match_brute_force(spark, rows, length, **options):
    data = [(text or "").encode() for _, text in rows]
    expected = [
        (doc_id, len(original), spans, bytes(kept))
        for (doc_id, _), original, (spans, kept) in zip(
            rows, data, remove_repeated_spans(data, length)
        )
    ]
    result = remove_repeated_bytes(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, [*map(tuple, r.removed)], bytes(r.kept)) for r in result
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert all(r["key"] == r["a.b"] == "extra" for r in result)


def assert_words_match_brute_force(spark, rows, window, **options):
    words = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in rows]
    expected = [
        (doc_id, len(original), spans, " ".join(kept))
        for (doc_id, _), original, (spans, kept) in zip(
            rows, words, remove_repeated_spans(words, window)
        )
    ]
    result = remove_repeated_words(
        make_documents_df(spark, rows), window, **options
    ).collect()
    actual = [(r.doc_id, r.n_words, [*map(tuple, r.removed)], r.kept) for r in result]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("pieces_per_bucket", [1024, 3])
def test_removes_repeated_bytes_regardless_of_bucket_size(spark, pieces_per_bucket):
    rows = with_edge_case_rows(TEXTS)
    assert_bytes_match_brute_force(
        spark, rows, 200, pieces_per_bucket=pieces_per_bucket
    )


@pytest.mark.parametrize("pieces_per_bucket", [1024, 3])
def test_removes_repeated_words_regardless_of_bucket_size(spark, pieces_per_bucket):
    rows = with_edge_case_rows(TEXTS)
    assert_words_match_brute_force(spark, rows, 35, pieces_per_bucket=pieces_per_bucket)


def test_handles_binary_alphabet_with_many_repeats_and_ties(spark, as_if_large):
    rng = random.Random(0)
    symbols = [rng.choices("ab", k=rng.randrange(120)) for _ in range(60)]
    byte_rows, word_rows = ([*enumerate(map(sep.join, symbols))] for sep in ("", " "))
    assert_bytes_match_brute_force(spark, byte_rows, 15, pieces_per_bucket=70)
    assert_words_match_brute_force(spark, word_rows, 15)


def test_whole_characters_option_leaves_valid_utf8(spark):
    result = remove_repeated_bytes(
        make_documents_df(spark, [*enumerate(TEXTS[-2:])]), whole_characters=True
    )
    assert [bytes(row.kept) for row in result.collect()] == [b"", b""]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []


def test_suffixes_are_sorted_within_their_groups():
    text = "".join(random.Random(1).choices("ab", [9, 1], k=300)).encode()
    starts = np.arange(len(text))
    group_offsets = np.array([0, 1, 3, 40, 300])
    result = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, len(text) - starts, group_offsets
    )
    for first, end in pairwise(group_offsets):
        suffixes = sorted(text[start:] for start in range(first, end))
        assert [text[start:] for start in result.order[first:end]] == suffixes
        lcp_lengths = [len(commonprefix(pair)) for pair in pairwise(suffixes)]
        assert result.common[first:end].tolist() == [-1, *lcp_lengths]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1, all anagrams have the same hash.
    data = np.frombuffer(b"baxabz", np.uint8)
    args = data, np.array([0, 3]), np.array([3, 3]), np.array([0, 2])
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(*args, bases=[1])
    assert sort_suffixes(*args, bases=[1, 257]).order.tolist() == [1, 0]
