"""Test locally consistent parsing and fingerprint-based text similarity."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paystrata.llm.fingerprints import (
    fingerprint_documents,
    compute_fingerprint,
    estimate_similarity,
    compute_phrase_signatures,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def compute_similarities(spark, *pairs):
    columns = {"number": "int", "one": "string", "other": "string"}
    pairs_df = make_df(
        spark, columns, [(index, *pair) for index, pair in enumerate(pairs)]
    )
    result_df = pairs_df.select(
        "number",
        estimate_similarity(compute_fingerprint("one"), compute_fingerprint("other")),
    )
    return [similarity for _, similarity in collect_sorted_rows(result_df)]


def test_fingerprints_are_unique_per_text_and_independent_of_partitioning(spark):
    long_text = generate_text(200_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "aa",
        "ab",
        "ba",
        "abaca",
        "acaba",
        "z" * 4999,
        "ab" * 999,
        long_text,
        f"{long_text}.",
    ]
    rows = [*enumerate(texts), (3, "a"), (None, "a")]
    actual = collect_sorted_rows(fingerprint_documents(documents(spark, rows)))
    assert actual == collect_sorted_rows(
        fingerprint_documents(documents(spark, rows[::-1]).repartition(11))
    )
    assert len(actual) == len(rows) and actual[0][1] == actual[1][1]
    assert len({fingerprint for _, fingerprint in actual}) == len(texts) - 1
    assert len({len(fingerprint) for _, fingerprint in actual}) == 1


def test_each_level_reconstructs_text_and_equal_signatures_imply_equal_bytes(spark):
    texts = [*EDGE_CASE_TEXTS[2:], generate_text(500, 2), generate_text(500, 3, "ab")]
    phrases_by_level = defaultdict(list)
    phrases_by_signature = defaultdict(set)
    signatures_df = compute_phrase_signatures(
        documents(spark, [*enumerate(texts), (-1, None)]), min_level=1
    )
    for doc_id, level, start, length, signature in collect_sorted_rows(signatures_df):
        phrase = texts[doc_id].encode()[start : start + length]
        phrases_by_level[doc_id, level].append(phrase)
        phrases_by_signature[signature].add(phrase)
    assert all(len(phrases) == 1 for phrases in phrases_by_signature.values())
    for (doc_id, level), phrases in phrases_by_level.items():
        parent_phrases = phrases_by_level.get((doc_id, level + 1), [])
        assert b"".join(phrases) == texts[doc_id].encode()
        assert len(parent_phrases) <= len(phrases) // 2 and bool(parent_phrases) == (
            len(phrases) > 1
        )


def test_interior_phrases_are_independent_of_passage_offset(spark):
    passage = generate_text(1000, 4)
    rows = [
        (
            offset,
            generate_text(9, offset)[:offset] + passage + generate_text(offset, offset),
        )
        for offset in range(12)
    ]
    signatures_df = compute_phrase_signatures(documents(spark, rows), min_level=1)
    interior_df = signatures_df.selectExpr(
        "level", "start - doc_id AS start", "length", "signature"
    ).filter(f"level <= 4 AND start BETWEEN 1000 AND {len(passage) - 1000}")
    counts = collect_sorted_rows(interior_df.groupBy(interior_df.columns).count())
    assert len(counts) > 1000 and {row[-1] for row in counts} == {len(rows)}


def test_similarity_approximates_fraction_of_shared_text(spark):
    a, b, c = (generate_text(1500, seed) for seed in range(3))
    similarities = compute_similarities(
        spark, (a, a), (a, f"x{a}"), (a + b, b + a), (a + b, c + a), (a, b)
    )
    assert similarities == pytest.approx([1, 1, 1, 1 / 3, 0], abs=0.1)
    assert compute_similarities(spark, (None, ""), ("", a), ("a", "a"), ("a", "b")) == [
        1,
        0,
        1,
        0,
    ]


def test_handles_empty_input_and_null_fingerprint(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert compute_phrase_signatures(documents(spark, [])).collect() == []
    null_similarity = estimate_similarity(compute_fingerprint("text"), F.col("lang"))
    assert collect_sorted_rows(
        documents(spark, [(1, "a")]).select(null_similarity)
    ) == [(None,)]
