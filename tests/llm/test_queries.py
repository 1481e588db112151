"""Test queries on the full sample tables against Python reference implementations."""

import hashlib
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from innclime.llm import queries
from tests.llm.brute_force import jaccard_components, remove_repeated_spans
from tests.llm.corpus import sort_rows

pytestmark = pytest.mark.usefixtures("small_batches")


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_result(result, schema: str, expected: list[tuple]) -> None:
    assert ", ".join(map(" ".join, result.dtypes)) == schema
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_tokens(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    encoded = [
        (doc_id, text, tokenizer.encode(text).ids) for doc_id, text in texts.items()
    ]
    assert_result(
        queries.bpe_round_trip(spark, sample_dir),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
        [
            (i, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for i, text, ids in encoded
        ],
    )
    assert_result(
        queries.cached_token_counts(spark, sample_dir),
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
        [(i, len(text.encode()), len(ids), len(ids) > 512) for i, text, ids in encoded],
    )


def test_repeated_bytes(spark, sample_dir, texts):
    data = [text.encode() for text in texts.values()]
    assert_result(
        queries.repeated_bytes_removed(spark, sample_dir),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
        [
            (
                doc_id,
                len(original),
                len(original) - len(kept),
                len(spans),
                sha256(bytes(kept)),
            )
            for doc_id, original, (spans, kept) in zip(
                texts, data, remove_repeated_spans(data, 200)
            )
        ],
    )


def test_repeated_words(spark, sample_dir, texts):
    words = [tuple(text.encode().split()) for text in texts.values()]
    assert_result(
        queries.repeated_words_removed(spark, sample_dir),
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
        [
            (doc_id, len(original), len(original) - len(kept), sha256(b" ".join(kept)))
            for doc_id, original, (_, kept) in zip(
                texts, words, remove_repeated_spans(words, 35)
            )
        ],
    )


def test_near_duplicates(spark, sample_dir, texts):
    assert_result(
        queries.jaccard_components(spark, sample_dir),
        "doc_id bigint, n_shingles bigint, component_id bigint",
        jaccard_components(list(texts.items()), 3, 90),
    )


def test_contamination(spark, sample_dir, texts):
    def normalize(text: str) -> str:
        return re.sub(r"[\W_]+", " ", f" {text.lower()} ")

    items = [
        *map(
            normalize,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    ]
    expected = [
        (i, any(map(normalize(text).__contains__, items))) for i, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result = queries.benchmark_contamination(spark, sample_dir).drop("matches")
    assert_result(result, "doc_id bigint, contaminated boolean", expected)


def test_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    unit_vectors = np.array(table["embedding"]) / np.linalg.norm(
        table["embedding"], axis=1, keepdims=True
    )
    n_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    result = queries.embedding_near_duplicates(spark, sample_dir).drop(
        "component_id", "kept"
    )
    expected = [*zip(table["vec_id"], n_links.tolist())]
    assert_result(result, "vec_id bigint, n_links bigint", expected)
