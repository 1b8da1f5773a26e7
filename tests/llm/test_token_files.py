"""Tests that token IDs match the reference tokenizer and round-trip through token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from paystrata.llm import queries
from paystrata.llm.token_files import TokenFile, read_token_files, write_token_files
from paystrata.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, resolve_tokenizer_path(queries.TOKENIZER), EOS_TOKEN_ID)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:])[:-1]]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("".join(EDGE_CASE_TEXTS[1:-1]), max_size=30) | st.text(), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [
        [*plain_ids(text), EOS_TOKEN_ID] for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(spark, plain_ids):
    encoder = Encoder(
        spark,
        resolve_tokenizer_path(queries.TOKENIZER),
        EOS_TOKEN_ID,
        remembered_words=5,
    )
    for text in (generate_text(40, 1), generate_text(3000, 1), *EDGE_CASE_TEXTS):
        assert encode_texts(encoder, [text]) == [[*plain_ids(text), EOS_TOKEN_ID]]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert encode_texts(Encoder(spark, path, EOS_TOKEN_ID), EDGE_CASE_TEXTS) == [
        [*enc.ids, EOS_TOKEN_ID] for enc in encodings
    ]


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, encoder, plain_ids, tmp_path
):
    sentence = generate_text(10, 2) + " "
    repeats = 2_200_000 // len(plain_ids(sentence))
    rows = [
        (None, "no id"),
        (-5, sentence * repeats),
        *enumerate(EDGE_CASE_TEXTS),
        *[(2**62, "twice")] * 2,
    ]
    path = str(tmp_path / "token files")
    manifest = write_token_files(
        documents(spark, rows[::-1]), path, encoder, 64, files=3
    )
    assert manifest.count() == 3

    ids_per_doc = [
        plain_ids(sentence) * repeats if doc_id == -5 else plain_ids(text)
        for doc_id, text in rows
    ]
    starts = accumulate((len(ids) + 1 for ids in ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids) + 1, np.array([*ids, EOS_TOKEN_ID], ID_TYPE).tobytes())
        for (doc_id, _), ids, start in zip(rows, ids_per_doc, starts)
    ]
    assert (
        list(map(tuple, read_token_files(spark, path).orderBy("start").collect()))
        == expected
    )


@pytest.mark.parametrize(
    "end_id, id_type", [(EOS_TOKEN_ID, np.uint16), (70_000, np.uint32)]
)
def test_random_access_to_sequences_is_zero_copy(
    spark, plain_ids, tmp_path, end_id, id_type
):
    text = generate_text(100, 3)
    encoder = Encoder(spark, resolve_tokenizer_path(queries.TOKENIZER), end_id)
    entry = write_token_files(
        documents(spark, [(0, text)]), str(tmp_path), encoder, 50
    ).first()
    allocated = pa.total_allocated_bytes()
    sequences = TokenFile(str(tmp_path / entry.file))
    (middle, _), (last, mask) = sequences[2], sequences[-1]
    assert pa.total_allocated_bytes() <= allocated and not middle.flags.owndata

    expected = [*plain_ids(text), end_id]
    tail = expected[50 * (len(sequences) - 1) :]
    assert (len(sequences), middle.dtype) == (entry.n_sequences, id_type)
    assert middle.tolist() == expected[100:150]
    assert last.tolist() == tail + [0] * (50 - len(tail))
    assert mask.to_pylist() == [True] * len(tail) + [False] * (50 - len(tail))


def test_empty_input_writes_no_token_files_and_output_is_not_overwritten(
    spark, encoder, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "late")]), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert list(tmp_path.glob("*.arrows")) == []


def test_reading_truncated_file_raises(spark, encoder, tmp_path):
    (entry,) = write_token_files(
        documents(spark, [(1, "text")]), str(tmp_path), encoder
    ).collect()
    file = tmp_path / entry.file
    file.write_bytes(pa.ipc.open_stream(file.read_bytes()).schema.serialize())
    with pytest.raises(PythonException, match="manifest lists"):
        read_token_files(spark, str(tmp_path)).collect()


def test_stored_token_ids_query_accounts_for_every_token(
    spark, sample_dir, sample_texts, plain_ids
):
    ids = [
        np.array([*plain_ids(text), EOS_TOKEN_ID], ID_TYPE)
        for text in sample_texts.values()
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = list(zip(sample_texts, starts, map(len, ids), map(zlib.crc32, ids)))
    assert collect_sorted_rows(queries.stored_token_ids(spark, sample_dir)) == expected
