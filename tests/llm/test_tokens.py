"""Test BPE encoding, decoding and cached token counts against the tokenizer libraries."""

import os
import random
import shutil

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from innclime.llm import bpe
from innclime.llm.queries import default_tokenizer
from innclime.llm.token_counts import count_tokens
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    sort_rows,
    with_edge_case_rows,
)

# Pre-tokenization edge cases: whitespace, contractions, special tokens and recent Unicode additions.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　​﻿\x00",
    *"'s 't 're 'll 'S ' a Zé 1 ½ Ⅳ ٣ ! <| |> <|endoftext|> \\ 東 🙂 ́".split(),
    *" ࡰ\U00011f50\U0001e4d0\U00031350\U0002ebf0\U00010d4a\U000e0001\U0010ffff",
]
TEXTS = [
    *("".join(random.Random(seed).choices(FRAGMENTS, k=40)) for seed in range(200)),
    "".join(map(chr, range(0xE000, 0x33000, 23))),
    generate_text(1, 120_000),
    "x" * 20_000 + " " * 20_000 + "<|endoftext|>" + "?" * 20_000,
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_token_ids_match_reference_and_round_trip(spark):
    rows = with_edge_case_rows(TEXTS)
    encode = load_reference_encoder(default_tokenizer())
    encoded = bpe.encode(make_documents_df(spark, rows), default_tokenizer())
    result = bpe.decode(encoded.selectExpr("*", "ids as piece"), default_tokenizer())
    expected = [(doc_id, encode(text or ""), text or "") for doc_id, text in rows]
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_salting_word_table_preserves_token_ids(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_INPUT_BYTES_PER_BUCKET", 1)
    monkeypatch.setattr(bpe, "_MAX_BUCKETS", 2)
    rows = [*enumerate(TEXTS[:30])]
    encode = load_reference_encoder(default_tokenizer())
    encoded = bpe.encode(make_documents_df(spark, rows), default_tokenizer())
    assert dict(encoded.collect()) == {doc_id: encode(text) for doc_id, text in rows}


def test_decoding_arbitrary_ids_matches_reference(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rng = random.Random(0)
    ids = [rng.choices([*range(90, 260), 50256, 99999], k=12) for _ in range(300)]
    ids_df = spark.createDataFrame(
        [(i,) for i in [*ids, None, [], [None]]], "ids array<int>"
    )
    expected = [tokenizer.decode(i, skip_special_tokens=False) for i in ids] + [""] * 3
    decoded = bpe.decode(ids_df, default_tokenizer()).collect()
    assert sorted(row.text for row in decoded) == sorted(expected)


def test_rejects_non_byte_level_bpe(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents_df(spark, []), tokenizer_file("word_bpe_49k.json"))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference(spark, folder, name):
    rows = with_edge_case_rows(TEXTS)
    encode = load_reference_encoder(tokenizer_file(name))
    expected = [
        (i, len((text or "").encode()), len(encode(text or ""))) for i, text in rows
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_file(name), folder
    )
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_only_distinct_misses_are_added_to_the_cache(
    spark, folder, tmp_path, as_if_large
):
    def run_and_get_cache_size(
        texts: list[str], tokenizer: str = default_tokenizer()
    ) -> int:
        counts_df = count_tokens(
            make_documents_df(spark, [*enumerate(texts)]), tokenizer, folder
        )
        assert [r.n_tokens for r in sorted(counts_df.collect())] == [
            len(t.split()) for t in texts
        ]
        return spark.read.parquet(folder.path).count()

    modified_tokenizer = shutil.copyfile(default_tokenizer(), tmp_path / "changed.json")
    modified_tokenizer.write_bytes(modified_tokenizer.read_bytes() + b"\n")
    assert run_and_get_cache_size(["one", *["one two"] * 9]) == 2
    assert run_and_get_cache_size(["one two", "one"]) == 2
    assert run_and_get_cache_size(["one", "one two three"]) == 3
    assert run_and_get_cache_size(["one"], str(modified_tokenizer)) == 4


def test_empty_input_returns_no_tokens(spark, folder):
    empty_df = make_documents_df(spark, [])
    assert (
        bpe.decode(
            bpe.encode(empty_df, default_tokenizer()), default_tokenizer()
        ).collect()
        == []
    )
    assert count_tokens(empty_df, default_tokenizer(), folder).collect() == []
