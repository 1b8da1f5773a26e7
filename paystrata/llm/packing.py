"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    iter_row_chunks,
)
from paystrata.llm.bin_completion import complete_bins
from paystrata.llm.corpus import select_texts
from paystrata.llm.tokens import Encoder
from paystrata.operators.reuse import materialize_with_metrics


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048
) -> DataFrame:
    """Encode each text and split it into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, zero-based `piece`, `start` within the document, `length` and `ids`. A null or
    empty text produces one piece containing only the end token. Rows are split independently,
    including those with null or duplicate ids.
    """
    return select_texts(docs).mapInArrow(
        partial(_encode_and_split, encoder, capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    group_size: int = 8192,
    max_steps: int = 20_000,
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a `sequence_id` and a contiguous `offset`.

    Pieces are hash-partitioned by `doc_id` and `piece` into groups of about `group_size`, so every
    group reflects the corpus's length distribution. Each group is packed by bin completion, which
    tries at most `max_steps` completions and always places every piece. Compared with packing
    globally, each group wastes roughly the unused tail of one sequence.

    Other columns are preserved, and existing `sequence_id` and `offset` columns are overwritten.
    Equal-length pieces are placed in `doc_id`, `piece` order. Duplicate rows are kept, and empty
    input returns no rows. Raises `ValueError` if a `length` is null or outside [1, `capacity`].
    """
    is_valid_length = F.col("length").between(1, capacity)
    staged, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"),
        all=F.count("*"),
        fitting=F.count_if(is_valid_length),
    )
    if metrics["fitting"] < metrics["all"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    n_groups = max(-(-metrics["all"] // group_size), 1)
    # Give each group its own range of sequence ids.
    base_id = F.shiftleft(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups)), 32)
    bucketed = staged.withColumns(
        {"sequence_id": base_id, "offset": F.lit(0).cast("bigint")}
    )
    # Data size doesn't reflect the cost of the search, so Spark must not coalesce partitions.
    n_tasks = min(n_groups, 4 * pieces.sparkSession.sparkContext.defaultParallelism)
    grouped = bucketed.repartition(max(n_tasks, n_groups // 16), "sequence_id").groupBy(
        "sequence_id"
    )
    return grouped.applyInArrow(
        lambda group: _pack_group(group, capacity, max_steps), bucketed.schema
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with its `length` and `ids`.

    `doc_ids` and `offsets` mark the piece boundaries so a trainer can build attention masks.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        concatenated_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _encode_and_split(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches):
        token_ids, offsets = encoder.encode(chunk["text"])
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        bounds = np.append(
            offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "ids": to_binary_array(token_ids, bounds),
            }
        )


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    sorted_pieces = group.sort_by([("doc_id", "descending"), ("piece", "descending")])
    lengths = sorted_pieces["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].append(row_index)
    sequence_ids = sorted_pieces["sequence_id"].to_numpy().copy()
    offsets = np.zeros(len(lengths), np.int64)
    for bin_index, piece_lengths in enumerate(
        complete_bins(lengths, capacity, max_steps)
    ):
        for length, offset in zip(piece_lengths, accumulate(piece_lengths, initial=0)):
            row_index = rows_by_length[length].pop()
            sequence_ids[row_index] += bin_index
            offsets[row_index] = offset
    passthrough = sorted_pieces.drop_columns(["sequence_id", "offset"])
    release_memory()
    return passthrough.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
