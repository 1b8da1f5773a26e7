"""Test that the prefix-tree Jaccard join exactly matches a brute-force comparison of shingle sets."""

import random
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import chain, combinations

import numpy as np
import pytest

from paystrata.llm import queries
from paystrata.llm.forest import PrefixForest
from paystrata.llm.jaccard import jaccard_join
from paystrata.llm.prefix_tree import PrefixTree, TokenSet
from paystrata.llm.sql import SHINGLE_COMPONENTS
from tests.brute_force import components
from tests.compare import connect_duckdb, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words


def shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_dedup(texts, width, threshold):
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left
        and 100 * len(left & right) >= round(100 * threshold) * len(left | right)
    ]
    component_ids = components(edges)
    degrees = Counter(chain.from_iterable(edges))
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id), degrees[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(rng, vocabulary, count, length):
    """Generate a random text followed by variants, each a lightly edited copy of an earlier one."""
    variants = [rng.choices(vocabulary, k=length)]
    while len(variants) < count:
        variant = list(rng.choice(variants))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(variant) + 1)
            variant[start : start + rng.randrange(3)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_prefix_tree_search_matches_brute_force(threshold):
    rng = random.Random(1)
    base_sets = [set(rng.sample(range(300), rng.choice([2, 10, 90]))) for _ in range(8)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(300), rng.randrange(8)))
        for _ in range(200)
    ]
    token_sets = [
        TokenSet(node, len(tokens), 1, np.array(sorted(tokens)))
        for node, tokens in enumerate(sets)
    ]
    tree = PrefixTree(token_sets[:120], threshold)
    matches = [
        (tree.members[member].node, probe)
        for member, probes in tree.search(token_sets, np.full(len(token_sets), -1))
        for probe in probes
    ]
    assert sorted(matches) == [
        (a, b)
        for a, left in enumerate(sets[:120])
        for b, right in enumerate(sets)
        if Fraction(len(left & right), len(left | right)) >= threshold
    ]


@pytest.mark.parametrize(
    "width, threshold, tree_tokens", [(3, 0.9, 900), (5, 0.8, 10**6), (1, 0.6, 99)]
)
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, width, threshold, tree_tokens
):
    rng = random.Random(2)
    vocabulary = words(400, 0)
    passage = generate_text(60, 1)
    texts = generate_near_duplicates(rng, vocabulary, 200, 70)
    for length in range(1, 120, 4):
        texts += generate_near_duplicates(rng, vocabulary, 5, length)
    texts += [f"{passage} {generate_text(seed % 25, seed)}" for seed in range(2, 80)]
    rng.shuffle(texts)
    run_join = partial(
        jaccard_join, documents(spark, enumerate(texts)), width, threshold, tree_tokens
    )
    expected = brute_force_dedup(texts, width, threshold)
    assert collect_sorted_rows(run_join(count_links=True)) == expected
    assert collect_sorted_rows(run_join()) == [row[:-1] for row in expected]


def test_handles_edge_case_rows_long_texts_and_similarity_at_threshold(spark):
    long_text = generate_text(150_000, 3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A",
        "a b",
        "a\tB ",
        "b a",
        "É",
        "é",
        long_text,
        f"{long_text} end",
    ]
    texts += [generate_text(count, 4) for count in (10, 11, 12)]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "a")]
    expected = brute_force_dedup(texts, 3, 0.9)
    assert [row[-1] for row in expected[-3:]] == [0, 1, 1]
    assert (
        collect_sorted_rows(
            jaccard_join(documents(spark, rows), 3, 0.9, count_links=True)
        )
        == expected
    )


def test_duplicate_heavy_corpus_needs_one_visit_per_near_duplicate_set(
    spark, monkeypatch
):
    original_search = PrefixForest._search
    visit_counts = []

    def search_spy(forest, members, visits):
        visit_counts.append(visits.count())
        return original_search(forest, members, visits)

    monkeypatch.setattr(PrefixForest, "_search", search_spy)
    base_text = generate_text(60, 5)
    texts = [
        text
        for n in range(1200)
        for text in ("same", f"{base_text} {n}", generate_text(20, n + 9))
    ]
    result_df = jaccard_join(documents(spark, enumerate(texts)), tree_tokens=5000)
    expected = [
        doc_id if doc_id % 3 == 2 else doc_id % 3 for doc_id in range(len(texts))
    ]
    assert [row[-1] for row in collect_sorted_rows(result_df)] == expected
    assert sum(visit_counts) == 1200


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=1.5)


def test_query_matches_reference_sql(spark, sample_dir, sample_docs):
    connection = connect_duckdb(sample_dir)
    connection.register("documents", sample_docs.toArrow())
    expected = sorted(connection.sql(SHINGLE_COMPONENTS).fetchall())
    assert (
        collect_sorted_rows(queries.shingle_duplicates(spark, sample_dir)) == expected
    )
