"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the data directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve their input columns.
Null or empty text passes every filter and produces no tokens. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.llm import bpe, decontamination, toxicity
from innclime.llm.identity import wrap_documents
from innclime.llm.jaccard_join import JaccardJoin
from innclime.llm.queries import default_tokenizer, read_corpus_table
from innclime.llm.suffix_dedup import remove_repeated_bytes
from innclime.session import build_session
from innclime.sources.folders import Folder, materialize, scratch_scope
from innclime.sources.outputs import save_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop each row it flags."""
    train_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, toxicity.train(train_docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Rows with a null id are kept."""
    return JaccardJoin(threshold=0.8, shingle_words=5).keep_one_of_each(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and drop documents this leaves empty.

    ``n_chars`` is recomputed for shortened documents. All other rows are unchanged.
    """
    deduped = remove_repeated_bytes(wrap_documents(docs), 200, whole_characters=True)
    text = F.col("kept").cast("string")
    is_unchanged = F.size("removed") == 0
    updated_row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    # Use a single generator: a filter would evaluate the substring removal a second time.
    output_rows = F.when(is_unchanged, F.array("row")).when(
        text != "", F.array(updated_row)
    )
    return deduped.select(F.inline(output_rows))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table in ``sf_dir``."""
    matches = decontamination.find_benchmark_matches(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded ``text`` for each row."""
    encoded = bpe.encode(docs, default_tokenizer())
    with_counts = encoded.selectExpr(
        "*", "ids as token_ids", "bigint(size(ids)) as n_tokens"
    )
    return bpe.decode(with_counts, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_scope() as keep:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a data folder, and store the tokenized documents as a table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--out", required=True, help="the folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    arguments = parser.parse_args()
    spark = build_session(arguments.master)
    with scratch_scope():
        save_table(run(spark, arguments.data), Folder(spark, arguments.out))


if __name__ == "__main__":
    main()
