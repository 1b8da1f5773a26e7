"""Store a tokenised corpus as Arrow stream files of fixed-length sequences.

A folder holds one file per range of document ids, and a Parquet `manifest` that lists the files.
Each row of a file is one sequence:

    input_ids       fixed-size list of uint16, or of uint32 for large vocabularies
    attention_mask  fixed-size list of booleans, false for the padding at the end of the file
    doc_ids         ids of the documents that start in this sequence
    doc_offsets     start offsets of those documents within the sequence

Fixed-size lists have no offsets, so a memory-mapped batch is a matrix that needs no decoding.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystrata.llm.arrays import to_binary_array, to_list_array, iter_row_chunks
from paystrata.llm.corpus import select_texts
from paystrata.llm.tokens import ID_TYPE, Encoder
from paystrata.sources.folders import Folder, escape_glob_path
from paystrata.sources.task_files import resolve_filesystem, new_file

PAD_ID = 0

_MANIFEST = "manifest"
_IDS_PER_BATCH = 1 << 20


class _Stretch(NamedTuple):
    """A contiguous chunk of token ids, with the ids and offsets of documents that start in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    def followed_by(self, other: "_Stretch") -> "_Stretch":
        return _Stretch(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.starts, other.starts + len(self.ids)]),
        )

    def cut(self, offset: int) -> tuple["_Stretch", "_Stretch"]:
        n_docs = np.searchsorted(self.starts, offset)
        head = _Stretch(self.ids[:offset], self.doc_ids[:n_docs], self.starts[:n_docs])
        return head, _Stretch(
            self.ids[offset:], self.doc_ids[n_docs:], self.starts[n_docs:] - offset
        )


_EMPTY_CHUNK = _Stretch(
    np.empty(0, ID_TYPE), pa.array([], pa.int64()), np.empty(0, np.int64)
)


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    sequence_length: int = 2048,
    files: int | None = None,
) -> DataFrame:
    """Write the token ids of all texts in ascending `doc_id` order and return the manifest.

    The manifest lists each `file` with its `first_token`, `n_tokens`, `n_sequences` and
    `n_documents`. It is committed last, and a folder that has one is never overwritten. At most
    `files` files are written, by default one per shuffle partition. Task retries are idempotent.

    A null or empty text produces only the end token, and a long text spans multiple sequences.
    Every row is written, with null `doc_id`s first and duplicates in a deterministic order. Empty
    input produces no token files.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists(_MANIFEST):
        raise FileExistsError(f"{folder.root} already holds token files")
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = select_texts(docs).repartitionByRange(
        *([files] if files else []), *sort_keys
    )
    file_stats = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        partial(_write_file, folder.root, encoder, sequence_length),
        "file string, n_tokens bigint, n_sequences bigint, n_documents bigint",
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    staging_dir = f"draft-{uuid.uuid4().hex}"
    file_stats.withColumn("first_token", first_token).write.parquet(
        folder.path(staging_dir)
    )
    folder.move(staging_dir, _MANIFEST)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest that lists a folder's token files."""
    return spark.read.parquet(escape_glob_path(f"{path}/{_MANIFEST}"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (unpadded corpus offset), `n_tokens` and `ids`."""
    manifest = read_manifest(spark, path)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_files, Folder(spark, path).root),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random access to the sequences of one local token file, for a training loop.

    `file[n]` returns a sequence's token ids and attention mask as views of the memory-mapped file.
    """

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._numbers = range(sum(map(len, self._batches)))

    def __len__(self) -> int:
        return len(self._numbers)

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row = divmod(self._numbers[number], len(self._batches[0]))
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _write_file(
    root: str, encoder: Encoder, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = _iter_fixed_size_chunks(
        encoder, batches, max(_IDS_PER_BATCH // length, 1) * length
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    to_batch = partial(
        _to_sequences, length, np.uint32 if encoder.largest_id >> 16 else np.uint16
    )
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.arrows"
    filesystem, base_path = resolve_filesystem(root)
    n_tokens = n_docs = 0
    with (
        new_file(filesystem, f"{base_path}/{file_name}") as sink,
        pa.ipc.new_stream(sink, to_batch(first_chunk).schema) as writer,
    ):
        for chunk in chain([first_chunk], chunks):
            writer.write_batch(to_batch(chunk))
            n_tokens += len(chunk.ids)
            n_docs += len(chunk.starts)
    stats = {
        "n_tokens": n_tokens,
        "n_sequences": -(-n_tokens // length),
        "n_documents": n_docs,
    }
    yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])


def _iter_fixed_size_chunks(
    encoder: Encoder, batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[_Stretch]:
    """Tokenise the rows and yield chunks of `chunk_size` ids. The last chunk may be shorter."""
    buffer = _EMPTY_CHUNK
    for rows in iter_row_chunks(batches):
        ids, offsets = encoder.encode(rows["text"])
        buffer = buffer.followed_by(_Stretch(ids, rows["doc_id"], offsets[:-1]))
        while len(buffer.ids) >= chunk_size:
            chunk, buffer = buffer.cut(chunk_size)
            yield chunk
    if len(buffer.ids):
        yield buffer


def _to_sequences(length: int, id_type: type, chunk: _Stretch) -> pa.RecordBatch:
    padding = (0, -len(chunk.ids) % length)
    ids = np.pad(chunk.ids.astype(id_type), padding, constant_values=PAD_ID)
    mask = np.pad(np.ones(len(chunk.ids), bool), padding)
    list_offsets = np.searchsorted(chunk.starts, np.arange(0, len(ids) + 1, length))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": to_list_array(chunk.doc_ids, list_offsets),
            "doc_offsets": to_list_array(
                (chunk.starts % length).astype(np.int32), list_offsets
            ),
        }
    )


def _from_sequences(batch: pa.RecordBatch) -> _Stretch:
    ids = (
        batch["input_ids"]
        .flatten()
        .to_numpy()[: batch["attention_mask"].flatten().true_count]
    )
    rows = pc.list_parent_indices(batch["doc_offsets"]).to_numpy()
    starts = (
        rows * batch["input_ids"].type.list_size
        + batch["doc_offsets"].flatten().to_numpy()
    )
    return _Stretch(ids, batch["doc_ids"].flatten(), starts)


def _read_files(
    root: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        position = entry["first_token"]
        with filesystem.open_input_stream(f"{base_path}/{entry['file']}") as source:
            for ids, doc_ids, starts in _reassemble_documents(
                pa.ipc.open_stream(source)
            ):
                offsets = np.append(starts, len(ids))
                columns = [
                    doc_ids,
                    position + starts,
                    np.diff(offsets),
                    to_binary_array(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                position += len(ids)
        if position != entry["first_token"] + entry["n_tokens"]:
            raise OSError(
                f"{entry['file']} does not hold the tokens that the manifest lists"
            )


def _reassemble_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[_Stretch]:
    buffer = _EMPTY_CHUNK
    for batch in batches:
        buffer = buffer.followed_by(_from_sequences(batch))
        complete_docs, buffer = buffer.cut(buffer.starts[-1])
        yield complete_docs
    yield buffer
