"""BPE encoding via a table of distinct words, and decoding via a join with the vocabulary pieces.

Exploding the corpus to one row per word would shuffle several times its size and skew frequent
words such as "the" into one task. Instead, documents are batched into *blocks* of a few megabytes,
and each block is dictionary-encoded into its distinct words and a word index for every position:

1. Each block sends its distinct words to the buckets of the hash-partitioned word table.
2. Each bucket encodes each of its words once and returns the token ids to the requesting blocks.
3. Each block joins its word positions with the responses to produce the token ids in order.

A frequent word occurs in every block, so its bucket would still grow with the corpus. The word
table is therefore salted, with one salt per roughly 8 GB of input. A word is encoded once per salt.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innclime.llm.arrays import (
    Strings,
    group_offsets,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
)
from innclime.llm.batches import Batches, configure_worker_memory, sanitized_text
from innclime.llm.vocabulary import Vocabulary
from innclime.operators.sizes import file_bytes
from innclime.session import task_count

# A message address is either a block id (0 and up) or a bucket id (-1 and down).
_MESSAGE_SCHEMA = (
    "address bigint, sender bigint, doc_ids array<bigint>, arrays array<binary>"
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "arrays": pa.list_(pa.binary()),
    }
)
_ENCODED_ARROW_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
# Sentinels that terminate each word and each word's token ids. Neither can occur in the data.
_END_OF_WORD, _END_OF_IDS = 0xFF, -1
_INPUT_BYTES_PER_BUCKET = 8 << 20
_MAX_BUCKETS = 1 << 10
# Decoding looks up this many ids per row, because a row costs far more than a lookup.
_IDS_PER_ROW = 16
# Limits the size of the broadcast table of vocabulary pieces.
_MAX_PIECES = 1 << 21


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the tokenizers library.

    The tokenizer file must describe a byte-level BPE. No tokens are added, and there is no
    truncation or padding. A special token's string inside a text is encoded as that token. Null or
    empty text yields no ids. Null and duplicate ``doc_id``s are preserved, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    configure_worker_memory(spark)
    vocabulary = Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))
    target_buckets = max(math.ceil(file_bytes(docs) / _INPUT_BYTES_PER_BUCKET), 1)
    n_buckets = min(max(task_count(spark), target_buckets), _MAX_BUCKETS)
    n_salts = math.ceil(target_buckets / n_buckets)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    # Sort so that a retried task produces the same blocks.
    words = texts.sortWithinPartitions("doc_id", "text").select(
        "doc_id", vocabulary.split(F.col("text")).alias("words")
    )
    # Both downstream steps reuse this shuffle, so the texts are split only once.
    messages = words.mapInArrow(
        partial(_emit_block_messages, n_buckets, n_salts), _MESSAGE_SCHEMA
    )
    by_address = messages.repartition(task_count(spark), "address").groupBy("address")
    responses = by_address.applyInArrow(
        lambda bucket: _encode_bucket(bucket, vocabulary), _MESSAGE_SCHEMA
    )
    return by_address.cogroup(responses.groupBy("address")).applyInArrow(
        _join_by_position, "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace each row's ``ids`` with the decoded ``text``, including special tokens.

    Unknown and null ids are skipped, and null or empty ``ids`` decode to an empty string. Invalid
    UTF-8 bytes become U+FFFD. All other columns are preserved, except an existing ``text``.
    """
    spark = encoded.sparkSession
    configure_worker_memory(spark)
    pieces = Vocabulary(Path(tokenizer_path).read_text(encoding="utf-8")).pieces()
    if len(pieces) > _MAX_PIECES:
        raise ValueError(
            f"A vocabulary may have {_MAX_PIECES} pieces, not {len(pieces)}"
        )
    piece_table = pa.table(
        {"id": pa.array(pieces.keys(), pa.int32()), "piece": list(pieces.values())}
    )

    # Broadcast joins keep a row's ids contiguous and in order, so reassembling them needs no
    # shuffle. The first chunk of ids carries the row's other columns.
    passthrough_cols = encoded.drop("ids", "text").columns
    row = F.struct(
        *(F.col(f"`{name}`") for name in passthrough_cols), F.lit(True).alias("text")
    )
    chunk_starts = F.expr(f"sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_ROW})")
    chunks = encoded.select(
        row.alias("row"), "ids", F.explode(chunk_starts).alias("start")
    )
    lookup = F.broadcast(spark.createDataFrame(piece_table))
    positions = range(_IDS_PER_ROW)
    for n in positions:
        join_condition = F.expr(f"get(ids, start + {n}) = id_{n}")
        chunks = chunks.join(
            lookup.toDF(f"id_{n}", f"piece_{n}"), join_condition, "left"
        )
    joined = chunks.select(
        F.when(F.col("start") == 0, F.col("row")).alias("row"),
        F.concat(*(F.coalesce(f"piece_{n}", F.lit(b"")) for n in positions)).alias(
            "piece"
        ),
    )
    decoded = joined.mapInArrow(_concatenate_pieces, joined.schema)
    return decoded.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.col("piece").cast("string").alias("text"),
    )


def _emit_block_messages(n_buckets: int, n_salts: int, blocks: Batches) -> Batches:
    """For each block, emit its words to their buckets and its word positions to itself.

    The messages, which are smaller than the task's input file, are buffered until all input is
    read. A loopback connection can deadlock if both directions of the worker's socket fill up.
    """
    output_batches = []
    partition_id = TaskContext.get().partitionId()
    base_address = -1 - partition_id % n_salts * n_buckets
    for block_id, docs in enumerate(blocks, partition_id << 32):
        words = docs["words"].flatten().cast(pa.binary()).dictionary_encode()
        buckets = (hash_strings(words.dictionary) % n_buckets).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        word_bytes, offsets = _add_terminators(
            *Strings.of(words.dictionary.take(order)), _END_OF_WORD
        )
        messages = [
            _build_message(
                base_address - buckets[order[start]],
                block_id,
                word_bytes[offsets[start] : offsets[end]],
            )
            for start, end in pairwise(group_offsets(buckets[order]))
        ]
        position_arrays = (
            docs["words"].value_lengths().to_numpy(),
            words.indices.to_numpy(),
            buckets,
        )
        position_message = _build_message(
            block_id, block_id, *map(_to_byte_planes, position_arrays)
        )
        messages.append(position_message | {"doc_ids": docs["doc_id"].to_pylist()})
        output_batches.append(
            pa.RecordBatch.from_pylist(messages, _MESSAGE_ARROW_SCHEMA)
        )
    yield from output_batches


def _encode_bucket(messages: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    """Return the token ids for each message's words, encoding every distinct word once."""
    bucket_id = messages["address"][0].as_py()
    if bucket_id >= 0:
        return _MESSAGE_ARROW_SCHEMA.empty_table()
    requests = [
        _decompress_array(arrays[0]) for arrays in messages["arrays"].to_pylist()
    ]
    words, word_indices = Strings(
        *_strip_terminators(np.concatenate(requests), _END_OF_WORD)
    ).distinct()
    encoded = map(vocabulary.word_encoder(), words.to_numpy(zero_copy_only=False))
    ids = pa.array(encoded, pa.list_(pa.int32()), size=len(words)).take(word_indices)

    flat_ids, offsets = _add_terminators(
        ids.values.to_numpy(), ids.offsets.to_numpy(), _END_OF_IDS
    )
    n_words = [np.count_nonzero(word_bytes == _END_OF_WORD) for word_bytes in requests]
    bounds = pairwise(offsets[lengths_to_offsets(n_words)])
    responses = [
        _build_message(block_id, bucket_id, flat_ids[start:end])
        for block_id, (start, end) in zip(messages["sender"].to_pylist(), bounds)
    ]
    return pa.Table.from_pylist(responses, _MESSAGE_ARROW_SCHEMA)


def _join_by_position(block: pa.Table, answers: pa.Table) -> pa.Table:
    """Assemble each document's token ids from the block's word positions and bucket responses."""
    if block["address"][0].as_py() < 0:
        return _ENCODED_ARROW_SCHEMA.empty_table()
    n_words, word_indices, buckets = map(
        _from_byte_planes, map(_decompress_array, block["arrays"][0].as_py())
    )
    by_bucket = answers.sort_by([("sender", "descending")])["arrays"].to_pylist()
    response_bytes = b"".join(zstandard.decompress(arrays[0]) for arrays in by_bucket)
    ids_per_word = to_list_array(
        *_strip_terminators(np.frombuffer(response_bytes, np.int32), _END_OF_IDS)
    )
    response_indices = np.argsort(np.argsort(buckets, kind="stable"))
    ids = ids_per_word.take(response_indices[word_indices])
    ids_per_doc = to_list_array(
        ids.values, ids.offsets.to_numpy()[lengths_to_offsets(n_words)]
    )
    return pa.table([block["doc_ids"][0].values, ids_per_doc], _ENCODED_ARROW_SCHEMA)


def _concatenate_pieces(batches: Batches) -> Batches:
    """Concatenate each run of pieces that starts with a non-null ``row`` into one text."""

    def iter_complete_rows() -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            if len(row_starts := np.flatnonzero(batch["row"].is_valid())):
                yield pa.concat_batches([*pending, batch[: row_starts[-1]]])
                pending, batch = [], batch[row_starts[-1] :]
            pending.append(batch)
        if pending:
            yield pa.concat_batches(pending)

    for batch in filter(len, iter_complete_rows()):
        row_starts = np.flatnonzero(batch["row"].is_valid())
        data, offsets = Strings.of(batch["piece"])
        raw_texts = (
            Strings(data, offsets[np.append(row_starts, len(batch))])
            .to_arrow()
            .to_pylist()
        )
        texts = pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.binary()
        )
        yield pa.record_batch({"row": batch["row"].take(row_starts), "piece": texts})


def _build_message(address: int, sender: int, *arrays: np.ndarray) -> dict:
    compressed = [zstandard.compress(array.tobytes()) for array in arrays]
    return {"address": address, "sender": sender, "arrays": compressed}


def _decompress_array(array: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(array), np.uint8)


def _to_byte_planes(numbers: np.ndarray) -> np.ndarray:
    """Split int32 values into one plane per byte position, which compresses better."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    return planes.reshape(4, -1).T.ravel().view("<i4")


def _add_terminators(
    values: np.ndarray, offsets: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(values, offsets[1:], terminator), offsets + np.arange(len(offsets))


def _strip_terminators(
    values: np.ndarray, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(values == terminator)
    return values[values != terminator], np.append(0, ends - np.arange(len(ends)))
