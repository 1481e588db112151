"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "key",
    "start",
    "words",
    "kept",
    "digest",
    "checksum",
    "count",
    "a.b",
)

EDGE_CASE_TEXTS = [None, "", " \t\n ", "x", "12 34 ?!", "naïve café 東京 🙂 é́"]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi né su ta ro vi be dü"
) -> str:
    """Generate sentences of random words deterministically from ``seed``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{edit}"], [words[pos], f"in{seed}"], []]
        )
    return " ".join(words)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids, then add edge-case texts, a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1001, 60)]))
    return [
        *rows,
        rows[-1],
        (0, generate_text(-1002, 60)),
        (None, generate_text(-1003, 60)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) rows, adding ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def sort_rows(rows: list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(map(tuple, rows), key=repr)
