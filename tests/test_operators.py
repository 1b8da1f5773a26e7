"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, groupby, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from paystrata.functions.times import floor_divide
from paystrata.operators.bitsets import BIT_COLUMN, WORD_COLUMNS, with_member_bits
from paystrata.operators.cooccurrence import count_cooccurrences, top_cooccurring_items
from paystrata.operators.graph import find_roots, connected_components
from paystrata.operators.joins import null_safe_join, lookup_side, salted_join, sized
from paystrata.operators.ordered import (
    with_running_totals,
    build_validity_periods,
    with_previous,
)
from paystrata.operators.quantiles import order_statistics
from paystrata.operators.ranking import deduplicate, top_per_group, top_rows
from paystrata.operators.rules import (
    PASSED_COLUMN,
    REASON_COLUMN,
    Rule,
    apply_rules,
    split_valid_invalid,
)
from paystrata.operators.similarity import find_one_edit_edges
from tests.brute_force import components, is_within_one_edit
from tests.builders import at, make_df
from tests.compare import sort_rows, get_physical_plan, collect_sorted_rows

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def scores(spark):
    rows = [("a", 3), ("a", 3), ("a", 1), ("b", 2), (None, 5), (None, 4), ("c", None)]
    return make_df(spark, KEY_VALUE_SCHEMA, rows)


def test_deduplicate_keeps_null_key_rows_unless_merge_null_keys_is_set(scores):
    order_by = [F.desc("value")]
    keyed_rows = [("a", 3), ("b", 2), ("c", None)]
    assert collect_sorted_rows(deduplicate(scores, ["key"], order_by)) == [
        *keyed_rows,
        (None, 4),
        (None, 5),
    ]
    assert collect_sorted_rows(
        deduplicate(scores, ["key"], order_by, merge_null_keys=True)
    ) == [*keyed_rows, (None, 5)]


def test_top_per_group_can_keep_ties(scores):
    top_df = top_per_group(
        scores, ["key"], [F.desc("value")], 1, "place", keep_ties=True
    )
    assert collect_sorted_rows(top_df.filter("key = 'a'")) == [("a", 3, 1), ("a", 3, 1)]


def test_top_rows(scores):
    assert collect_sorted_rows(top_rows(scores, [F.desc("value")], 2, "place")) == [
        (1, None, 5),
        (2, None, 4),
    ]


def test_null_rule_result_fails_by_default_or_excludes_row_from_both_outputs(scores):
    rules = [Rule("is_big", "value > 1"), Rule("has_key", F.col("key").isNotNull())]
    valid_df, invalid_df = split_valid_invalid(apply_rules(scores, rules), rules)
    assert collect_sorted_rows(valid_df) == [("a", 3), ("a", 3), ("b", 2)]
    assert ("c", None, False, True, False, "is_big") in collect_sorted_rows(invalid_df)
    assert invalid_df.columns == [
        "key",
        "value",
        "is_big",
        "has_key",
        PASSED_COLUMN,
        REASON_COLUMN,
    ]

    valid_df, invalid_df = split_valid_invalid(
        apply_rules(scores, rules, undecided_fails=False), rules
    )
    assert valid_df.count() + invalid_df.count() == scores.count() - 1


@pytest.mark.parametrize(
    "names", [("same", "SAME"), ("Value", "other"), (PASSED_COLUMN, "other")]
)
def test_conflicting_rule_names_are_rejected(scores, names):
    with pytest.raises(ValueError, match="rule names"):
        apply_rules(scores, [Rule(name, "true") for name in names])


@pytest.mark.parametrize(
    "limit, join", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
@pytest.mark.parametrize("check", [lookup_side, sized])
def test_lookup_is_broadcast_only_within_size_limit(spark, scores, check, limit, join):
    lookup_df = make_df(
        spark, {"key": "string", "name": "string"}, [("b", "bee"), (None, "none")]
    )
    joined_df = null_safe_join(scores, check(lookup_df, limit), ["key"])
    assert collect_sorted_rows(joined_df) == [
        ("b", 2, "bee"),
        (None, 4, "none"),
        (None, 5, "none"),
    ]
    assert join in get_physical_plan(joined_df)


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = ["hot"] * 600 + ["warm"] * 30 + ["cold", "alone"] + [None] * 50
    skewed_df = make_df(
        spark, KEY_VALUE_SCHEMA, ((key, i) for i, key in enumerate(keys))
    )
    lookup_rows = [
        ("hot", "first"),
        ("hot", "second"),
        ("warm", "w"),
        ("cold", "c"),
        (None, "n"),
    ]
    lookup_df = make_df(spark, {"key": "string", "name": "string"}, lookup_rows)
    joined_df = salted_join(
        skewed_df, lookup_df, "key", spread_by="value", rows_per_part=10
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key")
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_counts) < 400


def test_member_bits_count_distinct_members_across_words(spark):
    df = spark.range(30_000).selectExpr(
        "id % 7 AS kind", "string(id % 11003) AS member"
    )
    grouped_by_word = with_member_bits(df, "member").groupBy(
        F.col("kind") < 2, *WORD_COLUMNS
    )
    counts = grouped_by_word.agg(F.bit_count(F.bit_or(BIT_COLUMN))).collect()
    assert max(count for *_, count in counts) == 64
    for group_key in (True, False):
        expected = {i % 11003 for i in range(30_000) if (i % 7 < 2) == group_key}
        assert sum(count for key, *_, count in counts if key == group_key) == len(
            expected
        )


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [(f"k{i}", rng.choice([7, rng.randrange(50)])) for i in range(300)]
    measures = {"rows": F.lit(1), "value": F.col("value")}
    totals_df = with_running_totals(
        make_df(spark, KEY_VALUE_SCHEMA, rows), [F.desc("value"), "key"], measures
    )

    rows.sort(key=lambda row: (-row[1], row[0]))
    running_sums = list(accumulate(value for _, value in rows))
    expected = [
        (i + 1, key, running_sums[i], running_sums[-1])
        for i, (key, _) in enumerate(rows)
    ]
    assert (
        collect_sorted_rows(
            totals_df.select("running_rows", "key", "running_value", "total_value")
        )
        == expected
    )


@pytest.mark.parametrize("rows_per_part, is_split", [(40, True), (10_000, False)])
def test_with_previous_matches_lag_for_split_and_unsplit_groups(
    spark, many_partitions, rows_per_part, is_split
):
    rng = random.Random(7)
    group_sizes = {"hot": 300, None: 90, "cold": 5, "alone": 1}
    groups = {
        key: sorted(rng.sample(range(1000), size)) for key, size in group_sizes.items()
    }
    expected = [
        (key, value, previous)
        for key, values in groups.items()
        for previous, value in pairwise([None, *values])
    ]
    df = make_df(spark, KEY_VALUE_SCHEMA, rng.sample(expected, len(expected)))
    result_df = with_previous(df, ["key"], ["value"], rows_per_part)
    assert collect_sorted_rows(
        result_df.withColumn("previous", F.col("previous.value"))
    ) == sort_rows(expected)
    assert ("Union" in get_physical_plan(result_df)) == is_split


def test_validity_periods_merge_across_time_buckets(spark):
    rng = random.Random(2)
    events = [
        (key, at("1969-12-31 23:50", second), rng.choice(["on"] * 6 + ["off", None]))
        for key in "abc"
        for second in sorted(rng.sample(range(1500), 120))
    ]
    events_df = make_df(
        spark, {"key": "string", "moment": "timestamp", "state": "string"}, events
    )
    periods_df = build_validity_periods(
        events_df, ["key"], "moment", "state", timedelta(seconds=40)
    )

    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        changes = [next(run) for _, run in groupby(key_events, lambda event: event[2])]
        boundaries = [*(ts.replace(tzinfo=None) for _, ts, _ in changes), None]
        for version, (change, interval) in enumerate(
            zip(changes, pairwise(boundaries)), start=1
        ):
            expected.append((key, version, change[2], *interval))
    assert collect_sorted_rows(periods_df) == expected


@pytest.mark.parametrize("band_bits", [0, 3, 40])
def test_order_statistics_are_exact_for_any_bucket_width(spark, band_bits):
    rng = random.Random(3)
    group_sizes = {"one": 1, "two": 2, "hot": 400, None: 31}
    groups = {
        key: sorted(rng.choice([5, rng.randrange(-60, 60)]) for _ in range(size))
        for key, size in group_sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    positions = {
        "middle": lambda size: floor_divide(size + 1, 2),
        "last": lambda size: size,
    }
    df = make_df(spark, KEY_VALUE_SCHEMA, rows)
    result_df = order_statistics(df, ["key"], F.col("value"), positions, band_bits)
    expected = [
        (key, values[(len(values) - 1) // 2], values[-1])
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((400, leaf) for leaf in range(300, 400)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(130)),
        (999, 999),
    ]
    result_df = connected_components(
        make_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in components(edges).items() if node != root
    )


def test_find_roots_handles_long_chains_missing_parents_and_cycles(spark):
    chain = {node: node + 1 for node in range(70)} | {70: None}
    edge_cases = {
        100: 12345,
        101: 100,
        200: 200,
        300: 301,
        301: 302,
        302: 300,
        303: 302,
    }
    nodes_df = make_df(
        spark, {"id": "bigint", "parent": "bigint"}, (chain | edge_cases).items()
    )
    expected = (
        dict.fromkeys(chain, 70) | dict.fromkeys(edge_cases) | {100: 100, 101: 100}
    )
    assert dict(collect_sorted_rows(find_roots(nodes_df, "id", "parent"))) == expected


def test_one_edit_edges_yield_same_components_as_all_pairs_comparison(spark):
    rng = random.Random(5)
    texts = sorted(
        {"".join(rng.choices("abé🌿 ", k=rng.randrange(7))) for _ in range(250)}
    )
    df = make_df(spark, {"id": "bigint", "text": "string"}, enumerate(texts))
    edges = collect_sorted_rows(find_one_edit_edges(df, "id", "text"))
    pairs = combinations(range(len(texts)), 2)
    matching_pairs = [
        (a, b) for a, b in pairs if is_within_one_edit(texts[a], texts[b])
    ]
    assert {(low, high) for high, low in edges} <= set(matching_pairs)
    assert components(edges) == components(matching_pairs)


def test_single_edit_is_detected_at_any_position_in_long_text(spark):
    text = "".join(random.Random(7).choices("abé🌿", k=40_000))
    variants = [text[:64] + text[65:], text[:9999] + "x" + text[9999:], text[:-1] + "x"]
    df = make_df(
        spark,
        {"id": "bigint", "text": "string"},
        enumerate([text, *variants, f"x{text}x"]),
    )
    assert set(collect_sorted_rows(find_one_edit_edges(df, "id", "text"))) == {
        (1, 0),
        (2, 0),
        (3, 0),
    }


def test_salting_high_degree_nodes_preserves_connected_components(spark):
    edges = [(0, leaf) for leaf in range(1, 60)] + [
        (999, leaf) for leaf in range(59, 120)
    ]
    result_df = connected_components(
        spark.createDataFrame([*edges, (500, 501)]), rows_per_part=10
    )
    assert collect_sorted_rows(result_df) == [
        *((leaf, 0) for leaf in range(1, 120)),
        (501, 500),
        (999, 0),
    ]


def test_cooccurrence_counts_are_pruned_to_top_k_except_for_hot_items(spark):
    baskets = [(list(range(30)), [1 + group % 3] + [0] * 29) for group in range(12)]
    baskets_df = spark.createDataFrame(
        baskets, "basket array<bigint>, shards array<int>"
    )
    rows_per_item = dict(
        collect_sorted_rows(
            count_cooccurrences(baskets_df, 30, 4, leaders=5).groupBy("item_no").count()
        )
    )
    assert rows_per_item == {0: 3 * 29, **dict.fromkeys(range(1, 30), 5)}


@pytest.mark.parametrize("shard_memberships", [40, 1_000_000])
def test_top_cooccurring_items_are_exact_with_hot_item_and_group_of_all_items(
    spark, shard_memberships
):
    rng = random.Random(6)
    items = [f"i{i}" for i in range(40)]
    rows = [
        (rng.choice(["hot", rng.choice(items)]), rng.randrange(60)) for _ in range(400)
    ]
    rows += [(item, 99) for item in items]
    memberships_df = make_df(spark, KEY_VALUE_SCHEMA, [*rows, (None, 1), ("hot", None)])
    result_df = top_cooccurring_items(
        memberships_df, "value", "key", 3, 2, shard_memberships
    )

    baskets = defaultdict(set)
    for item, group in rows:
        baskets[group].add(item)
    item_counts = Counter(item for basket in baskets.values() for item in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    expected = []
    for item in item_counts:
        ranked = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item and count >= 2
        )
        for rank, (negated_count, other) in enumerate(ranked[:3], start=1):
            expected.append(
                (
                    item,
                    other,
                    rank,
                    -negated_count,
                    item_counts[item],
                    item_counts[other],
                )
            )
    assert collect_sorted_rows(result_df) == sorted(expected)
