"""Find the most frequently co-occurring items without a self-join.

The counts are the product of the sparse membership matrix with its transpose. A self-join would emit
a row for every pair in every group. Instead, items are partitioned into blocks, and each task streams
the groups containing a block's items into a fixed-size count matrix. An item's counts are then
final, so the task emits only its top partners. Only hot items have their groups split across shards.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.operators.joins import with_join_hint, estimate_size_bytes
from paystrata.operators.ordered import with_running_totals
from paystrata.operators.ranking import top_per_group
from paystrata.operators.reuse import materialize, materialize_with_metrics

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum memberships counted per task. An item with more is considered hot.
MEMBERSHIPS_PER_SHARD = 4_000_000
# Approximate maximum number of cells in a task's count matrix.
MAX_CELLS_PER_BLOCK = 2**24


def top_cooccurring_items(
    df: DataFrame,
    group_column: str,
    item_column: str,
    top_n: int,
    min_shared: int = 1,
    memberships_per_shard: int = MEMBERSHIPS_PER_SHARD,
) -> DataFrame:
    """Return each item's exact `top_n` partners, ranked by number of shared groups.

    The result has `item`, `partner`, `partner_rank`, `shared`, and each side's group count as
    `item_groups` and `partner_groups`. Ties go to the smaller partner. Hot items are sharded, and
    the work for a group that contains every item is distributed across blocks.
    """
    memberships_df = materialize(
        df.select(group_column, item_column).toDF("group", "item").dropna().distinct()
    )
    frequent_df = (
        memberships_df.groupBy("item").count().filter(F.col("count") >= min_shared)
    )
    indexed_df = with_running_totals(
        frequent_df, ["item"], {"items": F.lit(1)}
    ).selectExpr("item", "count AS item_groups", "running_items - 1 AS item_no")
    items_df, metrics = materialize_with_metrics(
        indexed_df,
        items=F.count("*"),
        memberships=F.sum("item_groups"),
        size=estimate_size_bytes(indexed_df),
    )
    items_df = with_join_hint(items_df, metrics["size"])
    shard = (
        F.pmod(
            F.xxhash64("group"), F.ceil(F.col("item_groups") / memberships_per_shard)
        )
        + 1
    )
    is_hot = F.col("item_groups") > memberships_per_shard
    entry = F.struct("item_no", F.when(is_hot, shard).otherwise(0))
    # Baskets are deduplicated, so their size is bounded by the item count, not the row count.
    baskets_df = (
        memberships_df.join(items_df, "item")
        .groupBy("group")
        .agg(
            F.collect_list(entry.cast("struct<basket:bigint, shards:int>")).alias(
                "entries"
            )
        )
        .filter(F.size("entries") > 1)
        .select("entries.basket", "entries.shards")
    )
    min_blocks = math.ceil((metrics["memberships"] or 1) / memberships_per_shard)
    partial_counts_df = count_cooccurrences(
        baskets_df, metrics["items"], min_blocks, top_n
    )
    pair_counts_df = partial_counts_df.groupBy("item_no", "partner_no").agg(
        F.sum("shared").alias("shared")
    )
    order_by = [F.desc("shared"), "partner_no"]
    return (
        top_per_group(pair_counts_df, ["item_no"], order_by, top_n, "partner_rank")
        .filter(F.col("shared") >= min_shared)
        .join(items_df, "item_no")
        .join(items_df.toDF("partner", "partner_groups", "partner_no"), "partner_no")
        .select(
            "item", "partner", "partner_rank", "shared", "item_groups", "partner_groups"
        )
    )


def count_cooccurrences(
    baskets_df: DataFrame, num_items: int, min_blocks: int, leaders: int
) -> DataFrame:
    """Return partial counts of the baskets `shared` by each `item_no` and `partner_no` pair.

    For each item in a `basket`, `shards` gives the shard that counts the basket for that item.
    An item counted entirely in shard 0 emits only its top `leaders` partners.
    """
    parallelism = baskets_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(num_items**2 / MAX_CELLS_PER_BLOCK), min_blocks, parallelism
    )

    def count_block_pairs(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = group_key[0].as_py()
        block = range(group_key[1].as_py(), num_items, num_blocks)
        counts = np.zeros((len(block), num_items), np.int64)
        for batch in batches:
            in_shard = batch["shards"].flatten().to_numpy() == shard
            _accumulate_basket_counts(counts, block, batch["basket"], in_shard)
        yield from _iter_pair_counts(counts, block, None if shard else leaders)

    def build_group_key(item_no: Column, shard: Column) -> Column:
        return F.struct(shard.alias("shard"), (item_no % num_blocks).alias("block"))

    return (
        baskets_df.select(
            "*",
            F.inline(F.array_distinct(F.zip_with("basket", "shards", build_group_key))),
        )
        # These partitions are small but compute-heavy, so Spark must not coalesce them by size.
        .repartition(2 * num_blocks, "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(
            count_block_pairs, "item_no bigint, partner_no bigint, shared bigint"
        )
    )


def _accumulate_basket_counts(
    counts: np.ndarray, block: range, baskets: pa.ListArray, in_shard: np.ndarray
) -> None:
    """Add co-occurrences to `counts` in place for the block's items selected by the `in_shard` mask."""
    members = baskets.flatten().to_numpy()
    sizes = baskets.value_lengths().to_numpy()
    end_offsets = np.cumsum(sizes)
    member_basket_ids = np.repeat(np.arange(len(sizes)), sizes)
    block_positions = np.flatnonzero(in_shard & (members % block.step == block.start))
    block_positions = block_positions[np.argsort(members[block_positions])]
    row_indices, first_indices = np.unique(
        members[block_positions] // block.step, return_index=True
    )
    for row_index, basket_ids in zip(
        row_indices, np.split(member_basket_ids[block_positions], first_indices[1:])
    ):
        # Offsets for gathering all baskets that contain this item from `members` into one array.
        offsets = np.repeat(
            end_offsets[basket_ids] - np.cumsum(sizes[basket_ids]), sizes[basket_ids]
        )
        np.add.at(counts[row_index], members[offsets + np.arange(len(offsets))], 1)


def _iter_pair_counts(
    counts: np.ndarray, block: range, leaders: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield nonzero counts, excluding self-pairs, optionally limited to the top `leaders` per item."""
    for item_no, item_counts in zip(block, counts):
        item_counts[item_no] = 0
        partners = np.flatnonzero(item_counts)
        if leaders:
            partners = partners[
                np.argsort(-item_counts[partners], kind="stable")[:leaders]
            ]
        yield pa.record_batch(
            [np.full(len(partners), item_no), partners, item_counts[partners]],
            names=["item_no", "partner_no", "shared"],
        )
