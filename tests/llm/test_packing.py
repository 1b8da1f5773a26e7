"""Tests that sequence packing minimises the bin count and preserves every token."""

import random
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pytest

from paystrata.llm import queries
from paystrata.llm.bin_completion import best_fit, complete_bins
from paystrata.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from paystrata.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, resolve_tokenizer_path(queries.TOKENIZER), end_id=0)


def brute_force_min_bins(lengths, capacity):
    """Return the minimum bin count by trying every item in every bin."""

    @cache
    def min_bins(index, remaining_capacities):
        if index == len(lengths):
            return len(remaining_capacities)
        length = lengths[index]
        open_bin_states = (
            (
                *remaining_capacities[:i],
                remaining - length,
                *remaining_capacities[i + 1 :],
            )
            for i, remaining in enumerate(remaining_capacities)
            if remaining >= length
        )
        next_states = [(*remaining_capacities, capacity - length), *open_bin_states]
        return min(min_bins(index + 1, tuple(sorted(state))) for state in next_states)

    return min_bins(0, ())


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(chain.from_iterable(bins)) == sorted(lengths)
    assert all(0 < sum(contents) <= capacity for contents in bins)


def assert_gapless(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        low, high = rng.choice([(1, 30), (4, 16), (6, 14), (7, 19)])
        lengths = [rng.randint(low, high) for _ in range(rng.randrange(11))]
        bins = complete_bins(lengths, 30, max_steps=10**6)
        assert_valid_packing(bins, lengths, 30)
        assert len(bins) == brute_force_min_bins(lengths, 30)
        num_improved += len(bins) < len(best_fit(lengths, 30))
    assert num_improved >= 5


def test_bin_completion_outperforms_best_fit_on_triplets():
    rng = random.Random(2)
    pairs = [(rng.randint(700, 950), rng.randint(520, 560)) for _ in range(600)]
    lengths = [length for pair in pairs for length in (*pair, 2048 - sum(pair))]
    bins = complete_bins(lengths, 2048, max_steps=3000)
    assert_valid_packing(bins, lengths, 2048)
    assert len(bins) <= 612 < 660 <= len(best_fit(lengths, 2048))


def test_zero_max_steps_falls_back_to_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert complete_bins(lengths, 10, max_steps=0) == best_fit(lengths, 10)
    assert len(complete_bins(lengths, 10, max_steps=10)) == 2


def test_packs_all_edge_case_rows_and_splits_only_oversized_documents(
    spark, encoder, plain_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 1),
        *(generate_text(seed % 40, seed) for seed in range(100)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "a")]
    pieces_df = split_into_pieces(documents(spark, rows), encoder, 128)
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", pieces_df.piece), 128, group_size=100
    )
    assert_gapless(packed_df, 128)

    expected = []
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 0], ID_TYPE)
        for piece, piece_ids in enumerate(np.split(ids, range(128, len(ids), 128))):
            expected.append(
                (doc_id, piece, 128 * piece, len(piece_ids), piece_ids.tobytes())
            )
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        expected
    )

    unpacked = [
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert sort_rows(unpacked) == sort_rows((piece[0], piece[-1]) for piece in expected)


def test_invalid_utf8_is_decoded_as_replacement_character(spark, encoder, plain_ids):
    # The text deliberately contains an invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        split_into_pieces(corrupt_df, encoder).first().length
        == len(plain_ids("a\ufffdb")) + 1
    )


def test_empty_input_yields_no_pieces(spark, encoder):
    assert pack_pieces(split_into_pieces(documents(spark, []), encoder)).collect() == []


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, bigint({length}) AS length")
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(pieces_df, 10)


def test_packing_plan_query_reaches_sequence_count_lower_bound(spark, sample_dir):
    packed_df = queries.packing_plan(spark, sample_dir)
    assert assert_gapless(packed_df, 2048) == -(
        -packed_df.groupBy().sum("length").first()[0] // 2048
    )
