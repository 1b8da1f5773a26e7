"""Partition ordered sets into size-bounded prefix trees and route each to the trees it must probe.

Each set has a partition key, `home`, and each partition is split by size into `parts` trees. Any
choice of keys gives the same links; a good one co-locates similar sets to reduce shuffling.
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm import arrays
from paystrata.llm.hot_keys import balanced_join
from paystrata.llm.prefix_tree import PrefixTree, TokenSet
from paystrata.operators.reuse import materialize

# Limits on the number of sets in a query batch and on the 64-bit words that they occupy.
_QUERY_BATCH_SIZE = 4096
_MAX_BITSET_WORDS = 1 << 20

# A set's role in a tree, in the order in which a task must receive them. Visitors only probe.
_MEMBER, _SETTLED_MEMBER, _VISITOR = range(3)

_RoutedSet = tuple[int, int, int, TokenSet]
_Link = tuple[int, int, int]


class PrefixForest:
    """Distributed prefix trees over `sets`, each with a total `load` of about `tree_tokens`.

    Each set has a `node`, sorted `tokens`, their `prefix`, `n_shingles`, `needed` (the minimum
    overlap for a link), `copies`, `load` and `home` (its partition key). If it is `settled`, all
    sets in its partition are known to be connected and are not compared with each other.

    Searches return `node`, `root` and `n_links`: spanning trees and counts instead of all pairs.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction, tree_tokens: int):
        self._contents = sets.select("node", "n_shingles", "copies", "tokens")
        self._threshold = threshold
        partition_loads = sets.groupBy("home").agg(F.sum("load").alias("weight"))
        self._planted = materialize(
            balanced_join(sets.drop("tokens"), partition_loads, "home")
            .withColumn("parts", F.ceil(F.col("weight") / tree_tokens))
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        )

    def is_crowded(self) -> bool:
        """Return whether any partition spans more than one tree."""
        return not self._planted.filter("parts > 1").isEmpty()

    def all_links(self) -> DataFrame:
        """Find every link exactly once.

        Each set probes the later trees of its own partition and all trees of its `_hosts`.
        """
        local_probes = self._planted.filter("NOT settled AND part + 1 < parts")
        probes = local_probes.selectExpr(
            "node", "home", "parts", "part + 1 AS first"
        ).union(self._hosts().withColumn("first", F.lit(0)))
        part = F.explode(F.sequence("first", F.col("parts") - 1))
        return self._search(self._planted, probes.select("node", "home", part))

    def some_links(self) -> DataFrame:
        """Find enough links to connect a large cluster, probing one tree per oversized partition."""
        oversized = self._planted.filter("parts > 1")
        probes = oversized.select("node", "home", "parts").union(
            self._hosts().filter("parts > 1")
        )
        part = F.pmod(F.xxhash64("node", "home"), "parts")
        return self._search(oversized, probes.select("node", "home", part))

    def _hosts(self) -> DataFrame:
        """Pair each `node` with the `home` and `parts` of larger partitions sharing a prefix token."""
        postings = self._planted.withColumn("token", F.explode("prefix"))
        partition_rank = F.struct("weight", "home", "parts")
        inverted_index = postings.groupBy("token", partition_rank.alias("host")).agg(
            F.min("needed").alias("least_needed"), F.max("n_shingles").alias("largest")
        )
        return (
            balanced_join(postings, inverted_index, "token")
            .filter(F.col("host") > partition_rank)
            .filter("n_shingles >= least_needed AND largest >= needed")
            .select("node", "host.home", "host.parts")
            .distinct()
        )

    def _search(self, members: DataFrame, probes: DataFrame) -> DataFrame:
        role = (
            F.when(F.col("settled"), _SETTLED_MEMBER).otherwise(_MEMBER).alias("role")
        )
        search = partial(_search_trees, self._threshold)
        return materialize(
            members.select("node", "home", "part", role)
            .union(probes.withColumn("role", F.lit(_VISITOR)))
            .join(self._contents, "node")
            .repartition("home", "part")
            .sortWithinPartitions("home", "part", "role")
            .mapInArrow(search, "node bigint, root bigint, n_links bigint")
        )


def _search_trees(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for links in batched(_iter_tree_links(_read_sets(batches), threshold), 10_000):
        yield pa.record_batch(
            list(np.array(links, np.int64).T), ["node", "root", "n_links"]
        )


def _read_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[_RoutedSet]:
    for batch in batches:
        tokens, offsets = arrays.from_list_array(batch["tokens"])
        columns = ("home", "part", "role", "node", "n_shingles", "copies")
        rows = zip(*(batch[name].to_pylist() for name in columns))
        for (partition_key, part, role, *fields), (start, stop) in zip(
            rows, pairwise(offsets)
        ):
            yield partition_key, part, role, TokenSet(*fields, tokens[start:stop])


def _iter_tree_links(
    rows: Iterable[_RoutedSet], threshold: Fraction
) -> Iterator[_Link]:
    """Build each tree from its members, which sort first, then probe it with batches of queries."""
    current_key = None
    for (*tree_key, role), group in groupby(rows, itemgetter(0, 1, 2)):
        sets = map(itemgetter(-1), group)
        is_visitor = role == _VISITOR
        if not is_visitor:
            current_key, tree = tree_key, PrefixTree(list(sets), threshold)
            sets = tree.members[:-1] if role == _MEMBER else []
        elif tree_key != current_key:
            # No members hashed to this tree, so there is nothing to probe.
            continue
        words_per_query = max(tree.width, *(member.size for member in tree.members))
        batch_size = max(
            min(_QUERY_BATCH_SIZE, _MAX_BITSET_WORDS // words_per_query), 1
        )
        for batch_index, queries in enumerate(batched(sets, batch_size)):
            indices = np.arange(len(queries)) + batch_index * batch_size
            yield from _probe_tree(
                tree, queries, np.full_like(indices, -1) if is_visitor else indices
            )


def _probe_tree(
    tree: PrefixTree, queries: Sequence[TokenSet], start_after: np.ndarray
) -> Iterator[_Link]:
    """Return the node, local component root and link count of each set linked by these queries."""
    all_sets = [*tree.members, *queries]
    nodes, copies = np.array(
        [(token_set.node, token_set.copies) for token_set in all_sets]
    ).T
    roots = np.arange(len(all_sets))
    counts = np.zeros(len(all_sets), np.int64)
    query_indices = np.where(
        start_after < 0, np.arange(len(tree.members), len(all_sets)), start_after
    )
    for member, matches in tree.search(queries, start_after):
        match_indices = query_indices[matches]
        counts[member] += copies[match_indices].sum()
        counts[match_indices] += copies[member]
        arrays.union_components(
            roots, np.full_like(match_indices, member), match_indices
        )
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    linked = counts > 0
    return zip(nodes[linked], min_nodes[roots[linked]], counts[linked])
