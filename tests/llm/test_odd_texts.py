"""Test single-row tables, so that an entire batch consists of null or invalid text."""

import pytest

from innclime.llm import language
from innclime.llm.queries import default_tokenizer
from innclime.llm.substring_dedup import remove_repeated_words
from innclime.llm.token_counts import count_tokens


# The second value is synthetic and deliberately invalid UTF-8.
@pytest.mark.parametrize(
    ("sql", "read_as"), [("null", ""), ("X'FF'", "\N{REPLACEMENT CHARACTER}")]
)
def test_null_is_read_as_empty_and_invalid_bytes_are_replaced(
    spark, folder, sql, read_as
):
    docs = spark.sql(f"select 1L as doc_id, cast({sql} as string) as text")
    model = language.train(spark.sql("select 'kalo' as text, 'aa' as lang"))
    assert language.predict_language(docs, model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert remove_repeated_words(docs).select("kept").collect() == [(read_as,)]
    counts_df = count_tokens(docs, default_tokenizer(), folder)
    assert counts_df.collect() == [(1, len(read_as.encode()), len(read_as))]
