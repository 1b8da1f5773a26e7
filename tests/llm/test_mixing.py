"""Tests that sampling rates meet domain and source targets, including for mixed-domain documents."""

import re

import numpy as np
import pytest

from paystrata.llm import queries
from paystrata.llm.domains import compute_domain_posteriors, fit_domain_model
from paystrata.llm.mixing import OTHER_SOURCES, mix_to_targets, temperature_weights
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

LABEL_SCHEMA = {"doc_id": "bigint", "domain": "string"}


@pytest.fixture(scope="module")
def model(spark):
    train_df = documents(
        spark, [(1, "import the"), (2, "goal the"), (3, None), (1, "import the")]
    )
    labels = [
        (1, "code"),
        (2, "sport"),
        (3, None),
        (None, "ghost"),
        (9, "ghost"),
        (1, "code"),
    ]
    return fit_domain_model(train_df, make_df(spark, LABEL_SCHEMA, labels))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a synthetic corpus skewed towards the sport domain and the web source."""
    texts = [
        "goal " * (1 + n % 5) + "import " * (n % 3) + "the " * (n % 7)
        for n in range(1500)
    ]
    texts += ["import the " * (1 + n % 4) for n in range(300)]
    sources = ["web", "web", "books", "web", None]
    return documents(
        spark, [(n, text, None, sources[n // 7 % 5]) for n, text in enumerate(texts)]
    )


def test_posteriors_match_tempered_naive_bayes(spark, model):
    rows = [(1, "goal goal\timport unseen"), (2, "goal import"), (3, None)]
    rows += [(4, "import " * 300_000), rows[0]]
    actual = collect_sorted_rows(
        compute_domain_posteriors(documents(spark, rows), model)
    )
    odds = 19**0.5
    assert model.domains == ["code", "sport"]
    assert [row[2:] for row in actual] == [
        (4, pytest.approx([1 / (1 + odds), odds / (1 + odds)])),
        (2, [0.5, 0.5]),
        (0, [0.5, 0.5]),
        (300_000, [1, 0]),
    ]


def test_expected_tokens_match_domain_and_source_targets(corpus, model):
    source_weights = {"web": 2, "books": 2, OTHER_SOURCES: 1, "absent": 5}
    mix = mix_to_targets(
        corpus, model, {"code": 3, "sport": 2}, source_weights, budget=0.8, max_rate=3
    )
    pdf = mix.documents.toPandas()
    tokens = pdf.rate * pdf.n_tokens
    token_budget = 0.8 * pdf.n_tokens.sum()
    assert tokens @ np.stack(pdf.posterior) / token_budget == pytest.approx(
        [0.6, 0.4], rel=0.002
    )
    by_source = tokens.groupby(pdf.source.fillna("none")).sum() / token_budget
    assert by_source.to_dict() == pytest.approx(
        {"web": 0.4, "books": 0.4, "none": 0.2}, rel=0.002
    )
    assert mix.expected == pytest.approx(mix.targeted, rel=0.002)
    assert (pdf.rate.min(), pdf.rate.max()) == (0, 3)
    assert (abs(pdf.copies - pdf.rate) < 1).all()
    assert (pdf.copies * pdf.n_tokens).sum() == pytest.approx(token_budget, rel=0.05)


def test_infeasible_targets_yield_least_squares_solution(spark, model):
    rows = [(1, "import " * 100, None, "a"), (2, "goal " * 900, None, "a")]
    mix = mix_to_targets(
        documents(spark, rows), model, temperature_weights(0), {"a": 1}, max_rate=2
    )
    # With code capped at 200, the sport token count x minimises (x - 500)^2 / 900 + (x - 800)^2 / 1000.
    assert mix.expected == pytest.approx({"code": 200, "sport": 12_200 / 19}, rel=0.001)


def test_assigns_rates_to_edge_case_rows_and_groups_null_sources(spark, model):
    rows = [
        (doc_id, text, None, f"s{doc_id}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "goal")]
    mix = mix_to_targets(
        documents(spark, rows * 2),
        model,
        temperature_weights(1),
        temperature_weights(1),
    )
    actual = collect_sorted_rows(
        mix.documents.select("doc_id", "domain", "rate", "copies")
    )
    assert [row[2:] for row in actual] == [(pytest.approx(1), 1)] * len(rows)
    assert (actual[0][1], actual[-1][1]) == ("code", "sport")
    source_names = {row.source for row in mix.sources.collect()}
    assert source_names == {
        OTHER_SOURCES,
        *(f"s{doc_id}" for doc_id in range(len(EDGE_CASE_TEXTS))),
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 27])
def test_high_cardinality_sources_meet_their_targets(spark, model, broadcast_bytes):
    rows = [(n, "goal import " * (1 + n % 9), None, f"site{n}") for n in range(2500)]
    rows += [(n, "goal import", None, "hot") for n in range(2500, 4000)]
    weights = temperature_weights(1), temperature_weights(0.5)
    mix = mix_to_targets(
        documents(spark, rows), model, *weights, broadcast_bytes=broadcast_bytes
    )
    pdf = mix.documents.toPandas()
    sqrt_tokens = pdf.n_tokens.groupby(pdf.source).sum() ** 0.5
    shares = (pdf.rate * pdf.n_tokens).groupby(pdf.source).sum() / pdf.n_tokens.sum()
    assert len(pdf) == 4000 and mix.sources.count() == 2501
    assert shares.tolist() == pytest.approx(
        (sqrt_tokens / sqrt_tokens.sum()).tolist(), rel=0.002
    )


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    empty_df = documents(spark, [])
    model = fit_domain_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert mix_to_targets(empty_df, model, {}, {}).documents.collect() == []
    mix = mix_to_targets(
        documents(spark, [(1, "a b")]),
        model,
        temperature_weights(0),
        temperature_weights(0),
        0.5,
    )
    assert collect_sorted_rows(mix.documents.select("domain", "rate")) == [
        ("unlabelled", 0.5)
    ]
    with pytest.raises(ValueError, match="negative"):
        mix_to_targets(empty_df, model, {"code": -1}, {})
    with pytest.raises(ValueError, match="negative"):
        mix_to_targets(
            documents(spark, [(1, "a", None, "web")]), model, {}, {"web": -1}
        )


def test_mixing_rates_query_rebalances_languages_without_python_udfs(
    spark, sample_dir, sample_docs, model
):
    rates_df = queries.mixing_rates(spark, sample_dir)
    plans = get_physical_plan(rates_df) + get_physical_plan(
        compute_domain_posteriors(sample_docs, model)
    )
    assert not re.search("Python|Pandas|Arrow", plans)
    pdf = rates_df.join(sample_docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert len(pdf) == sample_docs.count() and (pdf.domain == pdf.lang).mean() >= 0.98
    sqrt_tokens = pdf.n_tokens.groupby(pdf.lang).sum() ** 0.5
    shares = (pdf.rate * pdf.n_tokens).groupby(pdf.lang).sum() / pdf.n_tokens.sum()
    assert shares.tolist() == pytest.approx(
        (sqrt_tokens / sqrt_tokens.sum()).tolist(), rel=0.01
    )
