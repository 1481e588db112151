"""Queries that run each operator with production settings on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language,
    token_counts,
    toxicity,
)
from innclime.llm.jaccard_join import JaccardJoin
from innclime.llm.substring_dedup import remove_repeated_words
from innclime.llm.suffix_dedup import remove_repeated_bytes
from innclime.sources.folders import output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash the token ids and the decoded text."""
    tokenizer = tokenizer or default_tokenizer()
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), ","), 256
            ),
        }
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.predict_language(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def cached_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    cache_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the tokens in every document. Pass ``cache_dir`` to reuse counts across runs."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer or default_tokenizer(),
        output_folder(spark, cache_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag and the matching benchmark items for every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    flagged = decontamination.mark_contaminated(docs, matches)
    return flagged.select("doc_id", "contaminated", "matches")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.9."""
    return embedding_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), 0.9
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring from the documents and hash the remaining text."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), 200
    ).select(
        "doc_id",
        "n_bytes",
        _total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(threshold=0.9, shingle_words=3).components(docs)


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word sequence from the documents and hash the remaining text."""
    return remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents"), 35
    ).select(
        "doc_id",
        "n_words",
        _total_length(F.col("removed")).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
