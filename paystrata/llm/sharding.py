"""Partition documents into shards with equal row counts, colocating linked documents.

Uses balanced label propagation (Ugander and Backstrom, 2013). Each pass proposes moving documents
to the shard that holds most of their neighbours, and quotas limit how many moves are applied.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.copies import group_exact_duplicates
from paystrata.llm.corpus import with_global_row_index, select_texts
from paystrata.llm.expressions import typed_literal, uniform_draw
from paystrata.llm.hot_keys import max_rows_per_key
from paystrata.operators.joins import with_join_hint, salted_join_with_hot_keys
from paystrata.operators.ordered import with_running_totals
from paystrata.operators.reuse import materialize
from paystrata.operators.skew import find_hot_keys

Route = tuple[int, int]

_BYTES_PER_ROUTE = 64


def link_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Link each duplicate to the first document with the same text, treating null as empty."""
    digests = select_texts(docs).selectExpr(
        "doc_id AS node", "sha2(text, 256) AS digest"
    )
    return (
        group_exact_duplicates(digests)
        .select("node", "representative")
        .filter("node <> representative")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, max_passes: int = 20
) -> DataFrame:
    """Assign each distinct `doc_id` a `shard` and a `slot` within it, both contiguous from 0.

    `links` has two id columns and is undirected. Shard sizes differ by at most one regardless of
    the links, so a group larger than a shard is split. A group that can't be colocated in a full
    shard moves as a whole to one with enough free capacity. Unlinked documents fill the remaining
    capacity, and slots follow a deterministic pseudorandom order.

    Null ids are dropped. Rows and links are deduplicated, and links to unknown ids are ignored.
    Ties go to the document's current shard where possible and are otherwise broken by hash.
    """
    directed_edges = links.toDF("doc_id", "neighbour").filter("doc_id <> neighbour")
    edges = materialize(
        directed_edges.union(directed_edges.select("neighbour", "doc_id")).distinct()
    )
    hot_keys = find_hot_keys(edges, F.col("neighbour"), max_rows_per_key(edges))
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    is_linked = F.col("degree") > 0
    nodes = with_global_row_index(
        _compute_degrees(docs, edges), [~is_linked, *hash_order]
    )
    num_docs, num_linked = nodes.agg(F.count("*"), F.count_if(is_linked)).first()
    capacities = [
        len(range(shard, num_docs, num_shards)) for shard in range(num_shards)
    ]

    round_robin_shard = (F.col("place") % num_shards).cast("int").alias("shard")
    assignments = nodes.filter(is_linked).select("doc_id", "degree", round_robin_shard)
    free_slots = [
        capacity - len(range(shard, num_linked, num_shards))
        for shard, capacity in enumerate(capacities)
    ]
    for _ in range(max_passes):
        proposals = materialize(_propose_moves(assignments, edges, hot_keys))
        route_counts = (
            proposals.filter("target <> shard").groupBy("shard", "target").count()
        )
        demand = {
            (source, target): requested
            for source, target, requested in route_counts.collect()
        }
        quotas, free_slots = compute_move_quotas(demand, free_slots)
        assignments = _apply_moves(proposals, demand, quotas)
        if not any(quotas.values()):
            colocated = (
                _colocate_split_groups(assignments, edges, hot_keys, free_slots)
                if demand and any(free_slots)
                else None
            )
            if colocated is None:
                break
            assignments, free_slots = colocated

    cumulative_free = typed_literal(list(accumulate(free_slots)), "array<bigint>")
    first_free_shard = F.size(
        F.filter(cumulative_free, lambda end: end <= F.col("place") - num_linked)
    )
    unlinked_assignments = nodes.filter(~is_linked).select("doc_id", first_free_shard)
    shard_offsets = typed_literal(
        list(accumulate(capacities, initial=0)), "array<bigint>"
    )
    return with_global_row_index(
        assignments.drop("degree").union(unlinked_assignments), ["shard", *hash_order]
    ).select(
        "doc_id",
        "shard",
        (F.col("place") - shard_offsets[F.col("shard")]).alias("slot"),
    )


def compute_move_quotas(
    demand: Mapping[Route, int], free_slots: list[int]
) -> tuple[dict[Route, int], list[int]]:
    """Return the number of moves allowed per route and the remaining free slots per shard.

    Moves in opposite directions are paired as swaps. The rest use free or newly vacated slots.
    """
    quotas = {
        route: min(requested, demand.get(route[::-1], 0))
        for route, requested in demand.items()
    }
    free_slots, changed = list(free_slots), True
    while changed:
        changed = False
        for (source, target), requested in sorted(demand.items()):
            if extra_moves := min(
                requested - quotas[source, target], free_slots[target]
            ):
                quotas[source, target] += extra_moves
                free_slots[target] -= extra_moves
                free_slots[source] += extra_moves
                changed = True
    return quotas, free_slots


def _compute_degrees(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `degree` (edge count) of each distinct `doc_id`."""
    ids = docs.selectExpr("doc_id", "false AS is_edge").dropna()
    return (
        ids.union(edges.select("doc_id", F.lit(True)))
        .groupBy("doc_id")
        .agg(
            F.count_if("is_edge").alias("degree"),
            F.every("is_edge").alias("is_unknown"),
        )
        .filter("NOT is_unknown")
        .drop("is_unknown")
    )


def _node_priority() -> Column:
    return F.col("degree") + uniform_draw("standing", "doc_id")


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Add `target`, the shard with most of a document's neighbours, and the `gain` in local links.

    A document only moves to a shard that holds a higher-priority neighbour, ranked by degree with a
    random tiebreak. Otherwise two neighbours would swap shards indefinitely.
    """
    priority = _node_priority()
    neighbour_shards = assignments.select("doc_id", "shard", priority).toDF(
        "neighbour", "target", "standing"
    )
    votes = (
        salted_join_with_hot_keys(
            edges, neighbour_shards, "neighbour", "doc_id", hot_keys
        )
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.max("standing").alias("highest"))
    )
    is_current_shard = F.col("target") == F.col("shard")
    candidate = F.struct("votes", F.xxhash64("doc_id", "target"), "target")
    gain = F.zeroifnull("best.votes") - F.zeroifnull("at_home")
    return (
        assignments.join(votes, "doc_id", "left")
        .groupBy(*assignments.columns)
        .agg(
            F.max(F.when(F.col("highest") > priority, candidate)).alias("best"),
            F.max(F.when(is_current_shard, F.col("votes"))).alias("at_home"),
        )
        .select(
            *assignments.columns,
            F.when(gain > 0, F.col("best.target"))
            .otherwise(F.col("shard"))
            .alias("target"),
            gain.alias("gain"),
        )
    )


def _apply_moves(
    proposals: DataFrame, demand: dict[Route, int], quotas: dict[Route, int]
) -> DataFrame:
    """Apply the highest-gain moves within each route's quota and return the new assignments."""
    is_accepted = F.lit(quotas == demand)
    if quotas != demand and any(quotas.values()):
        routes = sorted(demand)
        route_offsets = accumulate((demand[route] for route in routes), initial=0)
        limits = proposals.sparkSession.createDataFrame(
            [
                (*route, offset + quotas[route])
                for route, offset in zip(routes, route_offsets)
            ],
            "shard int, target int, limit bigint",
        )
        sort_cols = [
            F.expr("target = shard"),
            "shard",
            "target",
            F.desc("gain"),
            "doc_id",
        ]
        hinted_limits = with_join_hint(limits, _BYTES_PER_ROUTE * len(routes))
        proposals = with_global_row_index(proposals, sort_cols).join(
            hinted_limits, ["shard", "target"], "left"
        )
        is_accepted = F.col("place") < F.col("limit")
    shard = F.when(is_accepted, F.col("target")).otherwise(F.col("shard"))
    return proposals.select("doc_id", "degree", shard.alias("shard"))


def _colocate_split_groups(
    assignments: DataFrame,
    edges: DataFrame,
    hot_keys: Mapping[int, int],
    free_slots: list[int],
) -> tuple[DataFrame, list[int]] | None:
    """Colocate split groups and return the new assignments and free slots, or None if none fit.

    Shards with the most free slots fill first. A group that would span two waits for a later pass.
    """
    members = materialize(_with_leaders(assignments, edges, hot_keys))
    groups = materialize(
        _find_split_groups(members, edges, hot_keys).filter(
            F.col("size") <= max(free_slots)
        )
    )
    if groups.isEmpty():
        return None
    shard_order = sorted(range(len(free_slots)), key=lambda shard: -free_slots[shard])
    cumulative_free = typed_literal(
        list(accumulate(free_slots[shard] for shard in shard_order)), "array<bigint>"
    )
    group_end = F.col("running_size")
    target_idx = F.size(
        F.filter(cumulative_free, lambda end: end <= group_end - F.col("size"))
    )
    targets = (
        with_running_totals(groups, ["size", "leader"], {"size": F.col("size")})
        .filter(group_end <= F.get(cumulative_free, target_idx))
        .select(
            "leader",
            F.get(typed_literal(shard_order, "array<int>"), target_idx).alias("target"),
        )
    )
    moves = materialize(
        salted_join_with_hot_keys(
            members, targets, "leader", "doc_id", hot_keys, "left"
        )
    )
    free_slots = list(free_slots)
    for source, target, count in (
        moves.dropna().groupBy("shard", "target").count().collect()
    ):
        free_slots[source] += count
        free_slots[target] -= count
    return (
        moves.select("doc_id", "degree", F.coalesce("target", "shard").alias("shard")),
        free_slots,
    )


def _with_leaders(
    assignments: DataFrame, edges: DataFrame, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Add `leader`, the highest-priority node among a document and its neighbours."""
    self_loops = assignments.select(
        "doc_id", F.col("doc_id").alias("neighbour"), _node_priority().alias("standing")
    )
    candidates = salted_join_with_hot_keys(
        edges, self_loops.drop("doc_id"), "neighbour", "doc_id", hot_keys
    ).unionByName(self_loops)
    leader = F.max_by("neighbour", F.struct("standing", "neighbour")).alias("leader")
    return assignments.join(candidates.groupBy("doc_id").agg(leader), "doc_id")


def _find_split_groups(
    members: DataFrame, edges: DataFrame, hot_keys: Mapping[int, int]
) -> DataFrame:
    """Return the `leader` and `size` of each group whose move would reduce cross-shard links."""
    neighbour_shards = members.selectExpr(
        "doc_id AS neighbour", "shard AS home", "leader AS follows"
    )
    same_group = F.col("leader") == F.col("follows")
    same_shard = F.col("shard") == F.col("home")
    # A link within the group is counted from both endpoints, so an external link has double weight.
    edge_gain = (
        F.when(same_group & ~same_shard, 1)
        .when(~same_group & same_shard, -2)
        .otherwise(0)
    )
    return (
        salted_join_with_hot_keys(
            edges, neighbour_shards, "neighbour", "doc_id", hot_keys
        )
        .groupBy("doc_id", "home", "follows")
        .count()
        .join(members, "doc_id")
        .groupBy("doc_id", "leader")
        .agg(F.sum(edge_gain * F.col("count")).alias("gain"))
        .groupBy("leader")
        .agg(F.count("*").alias("size"), F.sum("gain").alias("gain"))
        .filter("gain > 0")
    )
