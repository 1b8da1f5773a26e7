"""Identify languages with a byte-level recurrent network.

Each text is split into consecutive fixed-size windows, so texts of any length can share a batch.
The network classifies every byte, and a document's probabilities are mean-pooled over letter bytes.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm import arrays, recurrent
from paystrata.llm.corpus import (
    count_by_label,
    collect_examples,
    sanitize_text,
    returning_memory,
    select_texts,
)
from paystrata.llm.expressions import typed_literal, uniform_draw

UNDETERMINED = "und"

# Pool over ASCII letters and non-ASCII bytes. Digits and punctuation carry little language signal.
_IS_POOLED = np.isin(
    np.arange(recurrent.PAD + 1), [*string.ascii_letters.encode(), *range(128, 256)]
)
# This batch size keeps the network's arrays in the CPU cache.
_WINDOWS_PER_BATCH = 512
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training schedule. Increase both for many or closely related languages."""

    units: int = 8
    window: int = 64
    steps: int = 200
    batch: int = 48
    rate: float = 0.08


class LanguageModel(NamedTuple):
    """A trained network, its language labels in class order, and its window size in bytes."""

    languages: tuple[str, ...]
    network: recurrent.Network
    window: int


@returning_memory()
def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    max_bytes: int = 16 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns.

    Samples about `docs_per_language` documents per language, up to `max_bytes` of text in total.
    Rows with a null `lang` or no letters are excluded. A model with no training examples predicts
    `und` (undetermined) for every text.
    """
    labelled = select_texts(docs, F.col("lang").cast("string"))
    fractions = {
        lang: docs_per_language / count
        for lang, count in count_by_label(labelled, "lang").items()
    }
    fraction = typed_literal(fractions, "map<string, double>")[F.col("lang")]
    sample = labelled.filter(uniform_draw("sample", "doc_id") < fraction)
    examples = collect_examples(sample, max_bytes)
    examples = examples.filter(_has_letter(examples["text"]))
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(0)
    network = recurrent.init_network(config.units, max(len(languages), 1), rng)
    if len(languages) > 1:
        batches = _sample_training_batches(
            examples["text"].combine_chunks(), labels, config, rng
        )
        recurrent.train(network, batches, config.steps, config.rate)
    return LanguageModel(tuple(languages), network, config.window)


def predict_language(text: str | Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language (`lang_pred`) and its probability (`score`).

    The full text is scored. Null texts and texts with no letters return `und` with score 0. Ties
    are broken alphabetically.
    """

    @F.arrow_udf("lang_pred string, score double")
    def language(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(
            lambda chunk: _predict_language_batch(chunk, model), texts, _CHUNK_BYTES
        )

    return language(sanitize_text(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Apply `predict_language` to each row and return `doc_id`, `lang_pred` and `score`.

    Rows are scored independently, so null ids and duplicate rows are preserved.
    """
    predictions = docs.select(
        "doc_id", predict_language("text", model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def _predict_language_batch(texts: pa.Array, model: LanguageModel) -> pa.Array:
    probabilities = _pooled_probabilities(texts, model)
    is_scorable = _has_letter(texts).to_numpy(zero_copy_only=False) & bool(
        model.languages
    )
    class_names = pa.array([*model.languages, UNDETERMINED])
    predictions = np.where(
        is_scorable, probabilities.argmax(axis=1), len(model.languages)
    )
    # Round because float32 results vary slightly with a window's position in the batch.
    scores = np.where(is_scorable, probabilities.max(axis=1).round(4), 0)
    return pa.StructArray.from_arrays(
        [class_names.take(predictions), scores], ["lang_pred", "score"]
    )


def _pooled_probabilities(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    data, offsets = arrays.to_utf8_bytes(texts)
    window_offsets = arrays.lengths_to_offsets(-(-np.diff(offsets) // model.window))
    text_indices = arrays.offsets_to_parent_indices(window_offsets)
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - window_offsets[text_indices]) * model.window
    )
    sums = np.zeros((len(texts), len(model.network.bias)))
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = _windows(
            data, starts[batch], offsets[text_indices[batch] + 1], model.window
        )
        byte_probabilities = recurrent.predict_positions(model.network, windows)
        byte_probabilities *= _IS_POOLED[windows].astype(byte_probabilities.dtype)[
            :, None
        ]
        np.add.at(sums, text_indices[batch], byte_probabilities.sum(axis=0).T)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def _sample_training_batches(
    texts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, weighting each language by the square root of its text count."""
    data, offsets = arrays.to_utf8_bytes(texts)
    weights = np.bincount(labels)[labels] ** -0.5
    while True:
        indices = rng.choice(len(labels), config.batch, p=weights / weights.sum())
        text_starts = offsets[indices]
        stops = offsets[indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(stops - config.window, text_starts), endpoint=True
        )
        yield _windows(data, starts, stops, config.window), labels[indices]


def _windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip"), np.int16(recurrent.PAD)
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)
