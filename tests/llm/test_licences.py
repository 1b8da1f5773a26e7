"""Test licence notice detection on unseen wordings. All copyright holders are fictional."""

import re

import pytest

from paystrata.llm import queries
from paystrata.llm.licence_model import fit_licence_model
from paystrata.llm.licence_texts import TEMPLATES
from paystrata.llm.licences import detect_licence_notices, summarise_licences
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

HELD_OUT_EXAMPLES = {
    "# This project is licensed under the MIT License - see LICENSE.md": "MIT",
    ' * Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
    "© 2020 Acme. All rights reserved. Released under the BSD 3-Clause License.": "BSD-3-Clause",
    "Copyright 2019 Acme Ltd. ALL RIGHTS RESERVED": "LicenseRef-Proprietary",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    "Acme is distributed under the GNU Lesser General Public License version 3.": "LGPL-3.0",
    "Our server is released under the GNU Affero General Public License version 3": "AGPL-3.0",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA-4.0",
    "The text is licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    "The text is licensed under CC BY 4.0.": "CC-BY-4.0",
    "Permission is hereby granted, free of charge, to any person": "MIT",
    "Licensed under the Acme Community License.": None,
    "She studied at MIT and later lost her pilot's license.": None,
    "Die Katze spielt mit dem Ball.": None,
    "An Apache helicopter landed under the bridge.": None,
    "Human rights belong to all, and none are reserved for a few.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, f"{generate_text(30, seed)}\nReleased under the MIT License.")
        for seed in range(200)
    ]
    return fit_licence_model(documents(spark, [*rows, rows[0], (None, None)]))


def summary(spark, model, rows):
    docs = documents(spark, rows)
    return summarise_licences(docs, detect_licence_notices(docs, model))


def test_classifies_unseen_wordings_and_rejects_hard_negatives(spark, model):
    rows = [
        (seed, f"{generate_text(20, seed)}\n{text}\n{generate_text(9, 0)}")
        for seed, text in enumerate(HELD_OUT_EXAMPLES)
    ]
    actual = collect_sorted_rows(
        summary(spark, model, rows).select("doc_id", "licence")
    )
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (licence for _, licence in actual)))
        == HELD_OUT_EXAMPLES
    )


def test_model_confirms_every_template_and_is_sparse(spark, model):
    result_df = summary(
        spark, model, enumerate(template.text for template in TEMPLATES)
    )
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == [
        template[:2] for template in TEMPLATES
    ]
    weights = [weight for row in model.weights for weight in row]
    assert weights.count(0) > 0.6 * len(weights)


def test_selects_most_restrictive_licence_and_finds_none_in_edge_case_texts(
    spark, model
):
    dual_licence_text = "Released under the MIT License.\nLicensed under CC BY-NC 4.0."
    long_text = (
        generate_text(100_000, 1, "qwxyz")
        + "\nfiller\n" * 10_000
        + "All rights reserved."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, dual_licence_text),
        (20, dual_licence_text),
        (21, long_text),
        (None, "All rights reserved."),
    ]
    actual = collect_sorted_rows(
        summary(spark, model, rows).drop("licence", "probability")
    )
    proprietary_summary = (
        "Proprietary",
        "proprietary",
        ["LicenseRef-Proprietary"],
        1,
        0,
    )
    assert actual == [
        *(
            (doc_id, "unknown", "unknown", [], 0, 0)
            for doc_id in range(len(EDGE_CASE_TEXTS))
        ),
        (20, "CC-BY-NC", "restricted", ["CC-BY-NC-4.0", "MIT"], 2, 0),
        (21, *proprietary_summary),
        (None, *proprietary_summary),
    ]


def test_tie_is_unknown_and_prediction_without_template_match_is_unconfirmed(
    spark, model
):
    rows = [(1, "Something about the GNU Affero terms.")]
    result_df = summary(spark, model, rows).select("family", "n_unconfirmed")
    assert collect_sorted_rows(result_df) == [("unknown", 1)]
    zeros = [0.0] * len(model.families)
    zeroed_model = model._replace(weights=[zeros] * len(model.grams), intercepts=zeros)
    assert detect_licence_notices(documents(spark, rows), zeroed_model).collect() == []


def test_detection_plan_has_no_python_udf_or_shuffle(sample_docs, model):
    plan = get_physical_plan(detect_licence_notices(sample_docs, model))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_fits_model_on_empty_corpus(spark):
    assert summary(spark, fit_licence_model(documents(spark, [])), []).collect() == []


def test_query_matches_substring_search(spark, sample_dir, sample_texts):
    phrases = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "GNU General Public License",
        "LicenseRef-Proprietary": "All rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (
            doc_id,
            ", ".join(licence for licence, phrase in phrases.items() if phrase in text),
        )
        for doc_id, text in sample_texts.items()
    ]
    result_df = queries.document_licences(spark, sample_dir).select(
        "doc_id", "licences"
    )
    assert collect_sorted_rows(result_df) == expected
