"""Token counting with a persistent cache keyed by text and tokenizer.

The cache is a folder of Parquet tables, ``tokenizer=<digest>/delivery=<n>``, that map the SHA-256
of a text to its token count. A run atomically appends one ``delivery`` partition.
"""

import hashlib
from collections.abc import Callable
from functools import lru_cache, partial
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from innclime.llm.arrays import lengths_to_offsets, segment_sums
from innclime.llm.batches import Batches, configure_worker_memory, sanitized_text
from innclime.llm.vocabulary import Vocabulary, is_plain_byte_level
from innclime.operators.joins import join_null_safe, lookup_join
from innclime.sources.folders import Folder, materialize, scratch_scope

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
_WORD_CACHE_SIZE = 1 << 19


class _TokenizerFile(NamedTuple):
    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "_TokenizerFile":
        library = "sentencepiece" if Path(path).suffix == ".model" else "tokenizers"
        return cls(library, Path(path).read_bytes())

    def digest(self) -> str:
        """Return a cache key derived from the file content and the tokenizer library version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache: Folder,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, tokenizing only cache misses.

    A ``.model`` file is loaded with sentencepiece and any other file with tokenizers. No special
    tokens, truncation or padding are applied. Texts are normalized before hashing and counting:
    null becomes empty, invalid UTF-8 bytes become U+FFFD, and then ``normalize`` is applied. Null
    and duplicate ``doc_id``s are preserved, and other columns are ignored.
    """
    configure_worker_memory(docs.sparkSession)
    tokenizer = _TokenizerFile.read(tokenizer_path)
    cache_dir = cache / f"tokenizer={tokenizer.digest()}"
    texts = docs.select("doc_id", normalize(sanitized_text()).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    digests = materialize(texts.select("doc_id", "digest", n_bytes))

    with scratch_scope():
        # Pick one row per new text, so a heavily duplicated text is never shuffled into one task.
        distinct = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        cache_misses = materialize(
            distinct.join(_read_cache(cache_dir), "digest", "anti")
        )
        if not cache_misses.isEmpty():
            new_texts = join_null_safe(
                texts, cache_misses, ["doc_id", "digest"], "semi"
            )
            staging_dir = cache_dir.staging()
            _compute_cache_entries(new_texts, tokenizer).distinct().write.parquet(
                staging_dir.path
            )
            staging_dir.move_to(cache_dir.next_numbered("delivery"))

    token_counts = lookup_join(digests, _read_cache(cache_dir), ["digest"], ["doc_id"])
    return token_counts.select("doc_id", "n_bytes", "n_tokens")


def _read_cache(cache_dir: Folder) -> DataFrame:
    partition_paths = [(cache_dir / name).path for name in cache_dir.names("delivery=")]
    return cache_dir.spark.read.schema(_CACHE_SCHEMA).parquet(*partition_paths)


def _compute_cache_entries(texts: DataFrame, tokenizer: _TokenizerFile) -> DataFrame:
    """Compute cache entries, encoding each distinct word once if the tokenizer allows it."""
    if tokenizer.library == "tokenizers" and is_plain_byte_level(
        tokenizer.content.decode()
    ):
        vocabulary = Vocabulary(tokenizer.content.decode())
        words = texts.select("digest", vocabulary.split(F.col("text")).alias("words"))
        return words.mapInArrow(partial(_count_by_word, vocabulary), _CACHE_SCHEMA)
    return texts.select("digest", "text").mapInArrow(
        partial(_count_by_text, tokenizer), _CACHE_SCHEMA
    )


def _count_by_word(vocabulary: Vocabulary, batches: Batches) -> Batches:
    encode = vocabulary.word_encoder()
    count = lru_cache(_WORD_CACHE_SIZE)(lambda word: len(encode(word)))
    for batch in batches:
        words = batch["words"].flatten().cast(pa.binary()).dictionary_encode()
        counts = np.fromiter(
            map(count, words.dictionary.to_numpy(zero_copy_only=False)), np.int32
        )
        offsets = lengths_to_offsets(batch["words"].value_lengths().to_numpy())
        n_tokens = segment_sums(counts[words.indices.to_numpy()], offsets)
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})


def _count_by_text(tokenizer: _TokenizerFile, batches: Batches) -> Batches:
    if tokenizer.library == "sentencepiece":
        encode = SentencePieceProcessor(model_proto=tokenizer.content).encode
    else:
        hf_tokenizer = Tokenizer.from_buffer(tokenizer.content)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        encode = partial(hf_tokenizer.encode, add_special_tokens=False)
    for batch in batches:
        n_tokens = pa.array(
            [len(encode(text)) for text in batch["text"].to_pylist()], pa.int64()
        )
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})
