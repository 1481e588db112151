"""End-to-end tests for the corpus pipeline, using synthetic documents with injected cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from innclime.llm.queries import default_tokenizer
from innclime.sources.folders import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    generate_text,
    sort_rows,
    with_edge_case_rows,
)

PASSAGE = generate_text(900, 60)
ITEM = generate_text(901, 20)
CLEAN = with_edge_case_rows(
    [*(generate_text(seed, 90) for seed in range(60)), generate_text(60, 20_000)]
)
TOXIC = [
    (
        100 + i,
        f"{generate_text(100 + i, 40)} grumph zarxly {generate_text(200 + i, 40)}",
    )
    for i in range(30)
]
NEAR_DUPLICATES = [(200, CLEAN[5][1]), (201, apply_random_edits(CLEAN[6][1], 1, 1))]
PASSAGE_CONTEXTS = {
    300: ("A" + generate_text(300, 50) + "1", "3"),
    301: ("2", "4" + generate_text(301, 50)),
}
REPEATS = [(i, PASSAGE.join(context)) for i, context in PASSAGE_CONTEXTS.items()] + [
    (302, PASSAGE)
]
CONTAMINATED_ROW = (400, f"{generate_text(400, 50)} {ITEM} {generate_text(401, 50)}")


def write_folder(folder, rows) -> str:
    def make_table(schema: dict, records: list[tuple]) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in records], pa.schema(schema)
        )

    columns = {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    columns |= dict.fromkeys(("lang", "source", *CONFLICTING_COLUMNS), pa.string())
    labels = [
        (i, int((i, text) in TOXIC)) for i, text in rows if i is not None and i % 4
    ]
    tables = {
        "documents": make_table(
            columns, [(i, text, len(text or "")) for i, text in rows]
        ),
        "labels": make_table({"doc_id": pa.int64(), "toxic": pa.int32()}, labels),
        "benchmark": make_table(
            {"item_id": pa.int64(), "text": pa.string()}, [(1, ITEM)] * bool(rows)
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, [*CLEAN, *TOXIC, *NEAR_DUPLICATES, *REPEATS, CONTAMINATED_ROW]
    )
    distinct = [*{*CLEAN}]
    trimmed = [(i, "".join(context)) for i, context in PASSAGE_CONTEXTS.items()]
    expected_by_stage = [
        [*CLEAN, *NEAR_DUPLICATES, *REPEATS, CONTAMINATED_ROW],
        [*distinct, *REPEATS, CONTAMINATED_ROW],
        [*distinct, *trimmed, CONTAMINATED_ROW],
        [*distinct, *trimmed],
    ]
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes, name
        expected = [(i, text, len(text or "")) for i, text in rows]
        assert sort_rows(
            docs.select("doc_id", "text", "n_chars").collect()
        ) == sort_rows(expected)

    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokens = corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    assert sort_rows([(r.doc_id, r.text) for r in tokens]) == sort_rows(
        [(i, text or "") for i, text in expected_by_stage[-1]]
    )
    assert all(row.token_ids == tokenizer.encode(row.text).ids for row in tokens)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_returns_no_tokens(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, write_folder(tmp_path, rows))
    assert result.columns == ["doc_id", "token_ids", "n_tokens", "text"]
    assert sorted(result.collect()) == [(doc_id, [], 0, "") for doc_id, _ in rows]
