"""Tests that sharding co-locates linked documents while keeping shards balanced."""

import random
import zlib
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from paystrata.llm import queries
from paystrata.llm.sharding import (
    assign_shards,
    link_duplicate_texts,
    compute_move_quotas,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

EDGE_SCHEMA = {"one": "bigint", "other": "bigint"}
ROUTES = [
    (source, target) for source in range(4) for target in range(4) if source != target
]


def get_balanced_shard_assignments(rows, num_shards):
    """Map doc IDs to shards, asserting that slots are contiguous and sizes differ by at most one."""
    slots_by_shard = {shard: [] for shard in range(num_shards)}
    for _, shard, slot in rows:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )
    shard_by_doc = {doc_id: shard for doc_id, shard, _ in rows}
    assert len(shard_by_doc) == len(rows)
    return shard_by_doc


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.sampled_from(ROUTES), st.integers(1, 20)),
    st.lists(st.integers(0, 10), min_size=4, max_size=4),
)
def test_quotas_respect_capacity_and_only_reject_moves_into_full_shards(
    demand, free_slots
):
    (quotas, reported_remaining), remaining = compute_move_quotas(
        demand, free_slots
    ), list(free_slots)
    for (source, target), granted in quotas.items():
        remaining[source] += granted
        remaining[target] -= granted
    assert remaining == reported_remaining and min(remaining) >= 0
    assert all(0 <= quotas[route] <= requested for route, requested in demand.items())
    assert all(
        remaining[route[1]] == 0
        for route, requested in demand.items()
        if quotas[route] < requested
    )


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(1)
    edges = [
        (doc_id, doc_id - doc_id % 20 + rng.randrange(20))
        for doc_id in range(800)
        for _ in range(5)
    ]
    assignments_df = assign_shards(
        spark.range(800).toDF("doc_id"), make_df(spark, EDGE_SCHEMA, edges), 4, 6
    )
    shard_by_doc = get_balanced_shard_assignments(
        collect_sorted_rows(assignments_df), 4
    )
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.15 * len(edges)


def test_duplicates_are_colocated_and_oversized_group_fills_a_shard(spark):
    texts = [
        *["hot"] * 700,
        *(f"pair {n // 2}" for n in range(40)),
        *map(str, range(1300)),
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(100_000, 1)]))
    docs = documents(spark, [*rows, rows[-1], (None, "hot")])
    shard_by_doc = get_balanced_shard_assignments(
        collect_sorted_rows(assign_shards(docs, link_duplicate_texts(docs), 7)), 7
    )
    assert shard_by_doc.keys() == set(range(len(rows)))
    assert (
        max(Counter(shard_by_doc[doc_id] for doc_id in range(700)).values())
        >= len(rows) // 7 - 20
    )
    assert (
        sum(
            shard_by_doc[doc_id] == shard_by_doc[doc_id + 1]
            for doc_id in range(700, 740, 2)
        )
        >= 17
    )


def test_small_groups_move_out_of_shard_filled_by_large_group(spark):
    texts = [
        *["hot"] * 700,
        *(f"triple {n // 3}" for n in range(450)),
        *map(str, range(950)),
    ]
    docs = documents(spark, list(enumerate(texts)))
    shard_by_doc = get_balanced_shard_assignments(
        collect_sorted_rows(assign_shards(docs, link_duplicate_texts(docs), 7)), 7
    )
    assert (
        sum(
            len({shard_by_doc[doc_id + n] for n in range(3)}) > 1
            for doc_id in range(700, 1150, 3)
        )
        == 0
    )
    assert max(Counter(shard_by_doc[doc_id] for doc_id in range(700)).values()) >= 290


def test_handles_degenerate_edges_and_more_shards_than_documents(spark):
    edges_df = make_df(
        spark, EDGE_SCHEMA, [(1, 1), (1, None), (2, 99), (1, 2), (2, 1), (1, 2)]
    )
    for rows in ([], [(1, "a"), (2, "a"), (3, None)]):
        shard_by_doc = get_balanced_shard_assignments(
            collect_sorted_rows(assign_shards(documents(spark, rows), edges_df, 5)), 5
        )
        assert len(shard_by_doc) == len(rows)


def test_balanced_shards_query_colocates_all_duplicate_texts(
    spark, sample_dir, sample_texts
):
    actual = collect_sorted_rows(queries.balanced_shards(spark, sample_dir))
    shard_by_doc = get_balanced_shard_assignments(
        [(row[0], *row[4:6]) for row in actual], 24
    )
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in encoded.items()
    ]
    assert [row[:4] for row in actual] == expected
    assert len(
        {(encoded[doc_id], shard) for doc_id, shard in shard_by_doc.items()}
    ) == len(set(encoded.values()))
