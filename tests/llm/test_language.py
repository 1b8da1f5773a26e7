"""Test the recurrent network's gradients and language identification over full texts."""

import zlib

import numpy as np
import pytest

from paystrata.llm import queries, recurrent
from paystrata.llm.language import fit_language_model, identify_languages
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def rising(count):
    """Generate text in a synthetic language that differs from `falling` only in letter order."""
    return "abc abcabc " * count


def falling(count):
    return "cba cbacba " * count


@pytest.fixture(scope="module")
def model(spark):
    generators = {
        "up": rising,
        "down": falling,
        "greek": lambda count: generate_text(count, count, "αβγδε"),
    }
    rows = [
        (len(lang) * 100 + n, generate(n), lang)
        for lang, generate in generators.items()
        for n in range(20)
    ]
    rows += [rows[5], (1, None, "ghost"), (2, "123", "ghost"), (3, rising(9), None)]
    return fit_language_model(documents(spark, [*rows, (None, rising(3), "up")]))


@pytest.fixture
def network():
    initial_network = recurrent.init_network(3, 2, np.random.default_rng(1))
    return recurrent.Network(
        *(weights.astype(np.float64) for weights in initial_network)
    )


def test_backpropagation_matches_finite_differences(network):
    windows = np.array([[1, 2, 1, 0, 2], [2, 0, 1, recurrent.PAD, recurrent.PAD]]).T
    labels = np.array([0, 1])
    _, gradient = recurrent.loss_and_gradient(network, windows, labels)
    for name, weights in network._asdict().items():
        for index in np.ndindex(
            weights[:, :, :3].shape if name == "inputs" else weights.shape
        ):
            losses = []
            for step in (1e-6, -2e-6):
                weights[index] += step
                losses.append(recurrent.loss_and_gradient(network, windows, labels)[0])
            weights[index] += 1e-6
            numerical_gradient = (losses[0] - losses[1]) / 2e-6
            assert getattr(gradient, name)[index] == pytest.approx(
                numerical_gradient, abs=1e-7
            )


def test_prediction_uses_bidirectional_context_and_ignores_padding(network):
    def predict(*symbols):
        return recurrent.predict_positions(network, np.array(symbols)[:, None])[1]

    assert predict(1, 2, 3, recurrent.PAD, recurrent.PAD) == pytest.approx(
        predict(1, 2, 3)
    )
    assert predict(9, 2, 3) != pytest.approx(predict(1, 2, 3)) != predict(1, 2, 9)


def test_model_learns_letter_order_and_scores_full_text(spark, model):
    texts = [rising(2), falling(2), "δεαβ γα", rising(80_000) + falling(120_000)]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert model.languages == ("down", "greek", "up")
    assert [row[1] for row in predictions] == ["up", "down", "greek", "down"]
    assert [row[2] for row in predictions] == pytest.approx([1, 1, 1, 0.6], abs=0.03)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "€ ½ 🌿"), *[(None, rising(1))] * 2]
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows) and predictions[-1] == predictions[-2]
    for (_, text), (_, language, score) in zip(rows, predictions):
        has_letter = any(map(str.isalpha, text or ""))
        assert (language in model.languages and 0 < score <= 1) == has_letter
        assert ((language, score) == ("und", 0)) != has_letter


def test_tie_resolves_to_first_language(spark, model):
    zeroed_model = model._replace(
        network=recurrent.Network(*(0 * weights for weights in model.network))
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "a")]), zeroed_model)
    ) == [(1, "down", 0.3333)]


@pytest.mark.parametrize(
    "taught, verdict", [([], ("und", 0)), ([(1, "a", "xx")], ("xx", 1))]
)
def test_handles_models_trained_on_zero_or_one_language(spark, taught, verdict):
    model = fit_language_model(documents(spark, taught))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, *verdict)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir, sample_docs):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    held_out = predictions_df.join(sample_docs, "doc_id").toPandas()
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in held_out.doc_id)
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.985
