"""Tests that the toxicity model learns unigrams, bigrams and skip-grams. All toxic text is synthetic."""

import random
import zlib

import numpy as np
import pytest

from paystrata.llm import queries
from paystrata.llm.corpus import collect_examples, sample_labelled_documents
from paystrata.llm.toxicity import (
    FtrlConfig,
    fit_toxicity_model,
    fit_ftrl,
    score_toxicity,
)
from paystrata.sources.inputs import read_input_with_inferred_schema
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.test_models import area_under_roc

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
FILLER_WORDS = words(300, 0)


def surround_with_filler(phrase, seed):
    rng = random.Random(seed)
    formatted = phrase.format(*rng.choices(FILLER_WORDS, k=2))
    return " ".join(
        [*rng.choices(FILLER_WORDS, k=15), formatted, *rng.choices(FILLER_WORDS, k=15)]
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic = ["blockhead", "go away", "you {} turnip", "you {} {} turnip"]
    non_toxic = [
        "",
        "away go",
        "turnip you",
        "go",
        "away",
        "you",
        "turnip",
        "turnip {} you",
    ]
    phrases = (toxic + non_toxic) * 40
    rows = [
        (doc_id, surround_with_filler(phrase, doc_id))
        for doc_id, phrase in enumerate(phrases)
    ]
    labels = [(doc_id, int(phrase in toxic)) for doc_id, phrase in enumerate(phrases)]
    rows += [rows[0], (None, "no id"), (-1, None), (-2, "unjudged")]
    labels += [labels[0], (0, 0), (None, 1), (-1, 0), (-2, None), (-3, 1)]
    return fit_toxicity_model(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    expected = {
        "“BLOCKHEAD!”": 1,
        "Go away.": 1,
        "you utter turnip": 1,
        "you big old turnip": 1,
    }
    expected |= {
        "away go": 0,
        "turnip for you": 0,
        "you may well like turnip": 0,
        "": 0,
    }
    rows = [
        (doc_id, surround_with_filler(phrase, -doc_id - 999))
        for doc_id, phrase in enumerate(expected)
    ]
    actual = collect_sorted_rows(score_toxicity(documents(spark, rows), model))
    assert [row[-1] for row in actual] == list(expected.values())
    assert len(model.weights) < 100


def test_scores_edge_case_rows_independently_without_truncation(spark, model):
    long_text = generate_text(50, 7) * 8000
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "go"), (21, "away"), (30, long_text)]
    rows += [(31, f"{long_text} blockhead"), *[(None, "blockhead")] * 2]
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, rows).coalesce(1).orderBy("doc_id"), model)
    )
    assert [row[-1] for row in actual] == [0] * (len(rows) - 3) + [1] * 3
    assert (
        actual[0][1]
        == actual[1][1]
        == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    )


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert score_toxicity(empty_df, model).collect() == []
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "blockhead")]), model)
    )
    assert actual == [(1, pytest.approx(0.25), 0)]


def test_ftrl_update_matches_closed_form_and_l1_zeroes_small_weights():
    config = FtrlConfig(alpha=0.5, beta=1.0, l1=1.0, l2=2.0, max_epochs=1)
    rows = [np.array([0, 1])]
    values = np.array([6.0, 1.0])
    weights, intercept = fit_ftrl(rows, values, np.array([True]), 0.0, config)
    assert (weights.tolist(), intercept) == (
        [pytest.approx((3 - 1) / ((1 + 3) / 0.5 + 2)), 0],
        0,
    )


def test_training_examples_respect_row_and_byte_limits(spark):
    docs = documents(
        spark, [(0, "long" * 1000), *((n, "ten bytes.") for n in range(1, 100))]
    )
    labels = make_df(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id in range(500)])
    assert sample_labelled_documents(docs, labels, "toxic", 60).count() == 60
    assert (
        len(
            collect_examples(
                sample_labelled_documents(docs, labels, "toxic", 100), max_bytes=400
            )
        )
        == 40
    )


def test_training_does_not_collect_texts_or_zero_weight_features(spark, monkeypatch):
    rows = [
        (doc_id, generate_text(300, doc_id) if doc_id % 10 else "blockhead")
        for doc_id in range(100)
    ]
    docs = documents(spark, rows)
    labels = make_df(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(100)]
    )
    collected = []
    original_to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    assert len(fit_toxicity_model(docs, labels).weights) == 1
    assert (
        sum(table.nbytes for table in collected)
        < sum(len(text) for _, text in rows) / 20
    )


def test_held_out_metrics_meet_thresholds_without_label_leakage(
    spark, sample_dir, sample_docs, tmp_path
):
    labels = read_input_with_inferred_schema(spark, sample_dir, "labels")
    scored_df = queries.toxicity_scores(spark, sample_dir)
    held_out_pdf = scored_df.where("held_out").join(labels, "doc_id").toPandas()
    assert all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in held_out_pdf.doc_id
    )
    assert area_under_roc(held_out_pdf.toxic == 1, held_out_pdf.score) >= 0.9
    assert (held_out_pdf.toxic == held_out_pdf.predicted).mean() >= 0.93

    sample_docs.write.parquet(str(tmp_path / "documents.parquet"))
    altered_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1, toxic) AS toxic"
    )
    altered_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
