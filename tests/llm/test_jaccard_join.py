"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import pytest

from innclime.llm.jaccard_join import JaccardJoin
from tests.llm.brute_force import jaccard_components
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    sort_rows,
    with_edge_case_rows,
)

TEXTS = [
    *(
        apply_random_edits(generate_text(n, n), i, 1 + i * n // 250)
        for n in range(20, 400, 23)
        for i in range(5)
    ),
    *[generate_text(1, 30)] * 4,
    generate_text(2, 40, "ab cd ef").upper().replace(" ", "\t\n"),
    generate_text(2, 40, "ab cd ef"),
    "É b",
    "é b",
    "two words",
    "Two  words",
    "",
    generate_text(3, 30_000),
    apply_random_edits(generate_text(3, 30_000), 0, 200),
]


def assert_matches_brute_force(spark, rows, join):
    expected = jaccard_components(rows, join.shingle_words, round(100 * join.threshold))
    assert 1 < len({component for _, _, component in expected}) < len(dict(rows))
    assert sort_rows(
        join.components(make_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "join", [JaccardJoin(0.9, 3), JaccardJoin(0.8, 5, deep_every=1)]
)
def test_components_match_brute_force(spark, join):
    assert_matches_brute_force(spark, with_edge_case_rows(TEXTS), join)


def test_handles_duplicate_ids_across_text_lengths(spark):
    rows = [(i % 47, text) for i, text in enumerate(TEXTS[:85])]
    assert_matches_brute_force(spark, rows, JaccardJoin())


def test_preserves_links_when_candidate_groups_span_many_tiles(spark):
    # A small vocabulary produces many shared segments and many pairs right at the threshold.
    rng = random.Random(0)
    words = [f"w{i}" for i in range(26)]
    texts = [" ".join(rng.sample(words, rng.randint(8, 19))) for _ in range(500)]
    join = JaccardJoin(0.75, 1, deep_every=100, shingles_per_tile=4 * 512)
    assert_matches_brute_force(spark, [*enumerate(texts)], join)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (7, None),
        (7, None),
        (8, ""),
        (None, text),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = JaccardJoin().keep_one_of_each(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], *rows[3:]]
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(make_documents_df(spark, [])).collect() == []
