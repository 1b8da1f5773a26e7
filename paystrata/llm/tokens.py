"""Encode texts to token ids using a tokenizer file from the `tokenizers` library.

Ids are passed between Spark steps as binary values of little-endian unsigned 32-bit integers.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Sequence
from itertools import batched, filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from paystrata.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_list_array,
    map_words,
    lengths_to_offsets,
    to_utf8_bytes,
)

ID_TYPE = np.dtype("<u4")

# A full cache uses about 200 MB of memory per worker.
WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_BATCH = 1024

# Normalizer and pre-tokenizer steps under which no token depends on a neighbouring word.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer for Spark tasks. Appends `end_id` to every document and adds no other token.

    If the tokenizer encodes words independently, each worker encodes a distinct word once and
    caches the result. This gives the same ids as encoding whole texts, several times faster. The
    cache is cleared whenever it exceeds `remembered_words` entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        remembered_words: int = WORD_CACHE_SIZE,
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.end_id = end_id
        self.largest_id = max(end_id, max(vocabulary.values()))
        self._remembered_words = remembered_words
        self._ends_word = None
        if _is_wordwise(json.loads(tokenizer.to_str())):
            suffix = tokenizer.model.end_of_word_suffix
            word_end_ids = [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
            self._ends_word = np.isin(np.arange(self.largest_id + 1), word_end_ids)
        # Each worker reuses its copy of a broadcast, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._ends_word is None:
            ids, offsets = from_list_array(
                _to_id_lists(self._encode_each(texts.fill_null("").to_pylist()))
            )
        else:
            ids, offsets = map_words(self._recall, _detach_punctuation(texts))
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            ID_TYPE, copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        _, cache = self._shared.value
        if len(cache) > self._remembered_words:
            cache.clear()
        keys = words.to_numpy(zero_copy_only=False).tolist()
        cache_misses = list(filterfalse(cache.__contains__, keys))
        for batch in batched(filter(str.isalpha, cache_misses), _WORDS_PER_BATCH):
            cache.update(zip(batch, self._encode_together(batch)))
        for batch in batched(filterfalse(str.isalpha, cache_misses), _WORDS_PER_BATCH):
            cache.update(zip(batch, self._encode_each(batch)))
        return _to_id_lists(list(map(cache.get, keys)))

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode alphabetic words as one text, then split the ids after each end-of-word token."""
        (ids,) = self._encode_each([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, np.uint32)]) + 1
        if len(word_ends) != len(words):
            # Normalisation split a word, e.g. one containing a dotted capital I.
            return self._encode_each(words)
        return [
            ids[a:b] for a, b in pairwise([0, *(word_ends * ID_TYPE.itemsize).tolist()])
        ]

    def _encode_each(self, texts: Sequence[str]) -> list[bytes]:
        tokenizer, _ = self._shared.value
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _is_wordwise(config: dict) -> bool:
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *other_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step == _WORDWISE_SPLIT
        and all(step["type"] == "ByteLevel" for step in other_steps)
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    )


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and a comma or full stop to reduce word cardinality."""
    data, offsets = to_utf8_bytes(texts)
    positions = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    positions = positions[_IS_LETTER[data[positions - 1]]]
    spaced = to_binary_array(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )
    return spaced.view(pa.string())


def _to_id_lists(encoded: list[bytes]) -> pa.Array:
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
    return to_list_array(
        np.frombuffer(b"".join(encoded), np.uint32), lengths_to_offsets(lengths)
    )
