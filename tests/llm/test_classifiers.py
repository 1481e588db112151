"""Tests for toxicity scoring and language identification on held-out synthetic documents."""

import math
import random

import pytest
from pyspark.sql import functions as F

from innclime.llm import language, queries, toxicity
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    sort_rows,
    with_edge_case_rows,
)

INSULTS = ["grumph", "zarxly", "wexqop"]
SYLLABLES = {"aa": "ka lo mi né su ta", "bb": "sch ei un ger ta", "cc": "да ко ми ре"}


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows, labels = [], []
    for doc_id in range(400):
        words = generate_text(doc_id, 80).split()
        if is_toxic := doc_id % 5 == 0:
            words.insert(random.Random(doc_id).randrange(80), INSULTS[doc_id % 3])
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    rows += [(400, None), (401, ""), (None, "x"), rows[3]]
    labels += [(400, 1), (401, 0), (None, 1), (1, None), (999, 1), labels[0]]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.train(make_documents_df(spark, rows), labels_df)


def test_locates_toxic_sentence_using_only_document_labels(spark, toxicity_model):
    prefix = generate_text(1000, 30_000) + ".\n"
    sentence = "Kalo ZARXLY mita!"
    rows = [
        (1, f"{prefix}{sentence} {generate_text(1001, 50)}"),
        (2, generate_text(1002, 300)),
    ]
    toxic, clean = sorted(
        toxicity.score(make_documents_df(spark, rows), toxicity_model).collect()
    )
    assert clean.score < 0.5 < toxic.score and clean.offending == []
    assert [(s.start, s.text) for s in toxic.offending] == [
        (len(prefix.encode()), sentence)
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    sentences = ["Kalo grum mita.", "Suta wexq!", "Rovi bedü?"]
    docs = make_documents_df(spark, [*enumerate([" ".join(sentences), *sentences])])
    doc_score, *sentence_scores = (
        row.score for row in sorted(toxicity.score(docs, toxicity_model).collect())
    )
    assert doc_score == pytest.approx(
        1 - math.prod(1 - score for score in sentence_scores)
    )


def test_edge_case_rows_are_scored_and_retained(spark, toxicity_model):
    rows = with_edge_case_rows(["Grumph grumph."])
    docs = make_documents_df(spark, rows)
    scored = toxicity.score(docs, toxicity_model).collect()
    assert len(scored) == len(rows) and {
        row.score for row in scored if not row.text
    } == {0.0}
    filtered = toxicity.drop_toxic(docs, toxicity_model)
    assert filtered.columns == docs.columns
    assert sort_rows(filtered.select("doc_id", "text").collect()) == sort_rows(rows[1:])


def test_model_trained_without_labels_flags_nothing_as_toxic(spark):
    empty_df = make_documents_df(spark, [])
    model = toxicity.train(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert toxicity.score(empty_df, model).collect() == []
    assert (
        toxicity.drop_toxic(
            make_documents_df(spark, [(1, generate_text(1, 5000))]), model
        ).count()
        == 1
    )


def labelled_df(spark):
    rows = [
        (generate_text(i, 60 + 9 * len(s), s), lang)
        for lang, s in SYLLABLES.items()
        for i in range(9)
    ]
    return spark.createDataFrame(
        [*rows, (None, "dd"), ("kalo", None)], "text string, lang string"
    )


def test_unseen_words_back_off_to_shorter_ngrams(spark):
    expected = {
        "KALO misu": "aa",
        "gergergerscheiunun": "bb",
        "xgxhx": "bb",
        "кккк": "cc",
        generate_text(1, 20, SYLLABLES["aa"])
        + " "
        + generate_text(1, 50_000, SYLLABLES["cc"]): "cc",
        "12 34 ?! ́": "und",
        "": "und",
        None: "und",
    }
    docs = make_documents_df(spark, [(None, text) for text in [*expected, "東京"] * 2])
    predicted = language.predict_language(
        docs, language.train(labelled_df(spark))
    ).collect()
    predictions_by_text = {row.text: (row.lang_pred, row.score) for row in predicted}
    assert len(predicted) == 2 * len(predictions_by_text) and predictions_by_text.pop(
        "東京"
    )[1] == pytest.approx(1 / 3)
    assert {text: lang for text, (lang, _) in predictions_by_text.items()} == expected
    for lang, score in predictions_by_text.values():
        assert score == 0 if lang == "und" else 0.5 < score <= 1


def test_language_model_respects_max_entries(spark):
    model = language.train(labelled_df(spark), max_entries=600)
    assert sorted(model.languages) == sorted(SYLLABLES)
    assert sum(len(scores.features) for scores in model.scores.values()) <= 600


def test_language_is_undetermined_without_training_data(spark):
    model = language.train(labelled_df(spark).limit(0))
    assert (
        language.predict_language(make_documents_df(spark, [(1, "kalo")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.predict_language(make_documents_df(spark, []), model).collect() == []
    )


def test_held_out_accuracy_on_sample_tables(spark, larger_sample_dir):
    def compute_accuracy(predictions, table_name, match_expr):
        ground_truth = queries.read_corpus_table(spark, larger_sample_dir, table_name)
        held_out = predictions.filter("held_out").join(ground_truth, "doc_id")
        return held_out.agg(F.avg(F.expr(match_expr).cast("int"))).first()[0]

    languages = queries.predicted_languages(spark, larger_sample_dir)
    assert compute_accuracy(languages, "documents", "lang = lang_pred") > 0.98
    scores = queries.toxicity_scores(spark, larger_sample_dir)
    assert compute_accuracy(scores, "labels", "toxic = predicted") > 0.95
