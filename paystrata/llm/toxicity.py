"""Score toxicity by logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-proximal, from McMahan et al., "Ad Click Prediction: a View from
the Trenches" (2013). Its L1 penalty leaves a few hundred non-zero weights, which are shipped to
executors in the task closure.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm import arrays
from paystrata.llm.corpus import (
    sample_labelled_documents,
    sanitize_text,
    limit_examples_by_bytes,
    returning_memory,
)
from paystrata.operators.reuse import materialize_with_metrics

THRESHOLD = 0.5

# Word distances that form a pair feature: 1 for bigrams, 2 and 3 for skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
# Down-weight pairs: they far outnumber unigrams and so fit the labels by chance more often.
_PAIR_FEATURE_VALUE = 0.3
# Additive smoothing: treat each feature as if it occurred in this many more average documents.
_PRIOR_DOCUMENTS = 4
# Scoring prefilter: a feature is looked up only if a model feature shares its upper hash bits.
_SCREEN_SHIFT = 14
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A weight's learning rate is `alpha / (beta + its gradients' norm)`."""

    alpha: float = 1.0
    beta: float = 2.0
    l1: float = 2.5
    l2: float = 0.05
    min_updates: int = 20_000
    max_epochs: int = 50


class ToxicityModel(NamedTuple):
    """A sparse model: sorted feature hashes, their non-zero weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


@returning_memory()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 32 << 20,
    config: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Fit a model on the texts that `labels` marks by `doc_id` as `toxic` (1) or not (0).

    Training uses a sample capped at `max_documents` and `max_bytes` of text. A feature is selected
    if it occurs in at least two examples and has a positive toxic to non-toxic log-count ratio,
    which becomes its value (Wang and Manning, 2012). Harmless text around an insult therefore does
    little to lower the score. Executors hash and count the features; the driver collects only the
    selected ones, and no text.

    Null labels are ignored, a document with conflicting labels is treated as toxic, and a model
    fitted on no examples scores every text 0.25.
    """
    examples = limit_examples_by_bytes(
        sample_labelled_documents(docs, labels, "toxic", max_documents), max_bytes
    )
    feature_sets, metrics = materialize_with_metrics(
        examples.select(
            "turn", F.col("toxic").cast("boolean"), _feature_set("text").alias("set")
        ),
        all=F.zeroifnull(F.sum(F.size("set"))),
        toxic=F.zeroifnull(F.sum(F.when(F.col("toxic"), F.size("set")))),
    )
    features, values = _select_features(
        feature_sets, (metrics["toxic"] + 1) / (metrics["all"] + 2)
    )
    rows, is_toxic = _collect_training_rows(feature_sets, features)
    prior = np.log((is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1.5))
    weights, intercept = fit_ftrl(rows, values, is_toxic, prior, config)
    is_nonzero = weights != 0
    return ToxicityModel(
        features[is_nonzero], (weights * values)[is_nonzero], intercept
    )


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Return the probability that a whole text is toxic (intercept only if null or empty)."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(
            lambda chunk: _score_batch(chunk, model), texts, _CHUNK_BYTES
        )

    return toxicity(sanitize_text(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` (1 if the score is at least 0.5).

    Rows are scored independently, so null ids and duplicate rows are preserved.
    """
    scored = docs.select("doc_id", toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def fit_ftrl(
    rows: list[np.ndarray],
    values: np.ndarray,
    targets: np.ndarray,
    prior: float,
    config: FtrlConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by FTRL-proximal. Each row holds indices into `values`."""
    values = np.append(values, 1.0)
    z = np.zeros(len(values))
    grad_norms = np.zeros(len(values))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(z[indices]) * np.maximum(
            np.abs(z[indices]) - config.l1, 0
        )
        return -thresholded / (
            (config.beta + grad_norms[indices]) / config.alpha + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(min(config.min_updates // max(len(rows), 1) + 1, config.max_epochs)):
        for row_index in rng.permutation(len(rows)):
            indices = np.append(rows[row_index], len(values) - 1)
            weights = compute_weights(indices)
            error = _logistic(prior + weights @ values[indices]) - targets[row_index]
            gradient = error * values[indices]
            new_norms = np.hypot(grad_norms[indices], gradient)
            z[indices] += (
                gradient - (new_norms - grad_norms[indices]) / config.alpha * weights
            )
            grad_norms[indices] = new_norms
    weights = compute_weights(slice(None))
    return weights[:-1], float(prior + weights[-1])


def _hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of 32-bit feature hashes per word, and each text's row offset.

    Unigram hashes are even and pair hashes are odd. A pair that would cross a text boundary is
    replaced by the unigram hash.
    """
    word_hashes, offsets = arrays.map_words(_hash_lowercase_words, texts)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(word_hashes))
    unigrams = (word_hashes >> 33 << 1).astype(np.uint32)
    left_hashes = arrays.mix64(word_hashes)
    columns = [unigrams]
    for distance in _PAIR_DISTANCES:
        pair_hashes = arrays.mix64(
            left_hashes + np.roll(word_hashes, -distance) + (distance > 1)
        )
        columns.append(
            np.where(remaining > distance, pair_hashes.astype(np.uint32) | 1, unigrams)
        )
    return np.stack(columns, axis=1), offsets


def _hash_lowercase_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and hash its alphanumeric runs. Most words are a single run."""
    trimmed = pc.utf8_lower(pc.ascii_rtrim(words, ".,"))
    needs_split = pc.invert(pc.utf8_is_alnum(trimmed))
    spaced = pc.replace_substring_regex(
        trimmed.filter(needs_split), r"[^\pL\pM\pN]+", " "
    )
    return arrays.hash_strings(
        pc.split_pattern(pc.replace_with_mask(trimmed, needs_split, spaced), " ")
    )


def _feature_set(text: str) -> Column:
    """Return a text's distinct feature hashes, sorted and then reinterpreted as signed integers."""

    def extract_features(texts: pa.Array) -> pa.Array:
        features, offsets = _hashed_features(texts)
        feature_sets = [
            arrays.sorted_distinct(rows.ravel())
            for rows in np.split(features, offsets[1:])
        ]
        list_offsets = arrays.lengths_to_offsets(
            [len(hashes) for hashes in feature_sets[:-1]]
        )
        return arrays.to_list_array(
            np.concatenate(feature_sets).view(np.int32), list_offsets
        )

    @F.arrow_udf("array<int>")
    def feature_set(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(extract_features, texts, _CHUNK_BYTES)

    return feature_set(text)


def _collect_training_rows(
    feature_sets: DataFrame, features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each example's indices into `features` and its label, ordered by `turn`."""

    @F.arrow_udf("array<int>")
    def lookup_indices(hash_lists: pa.Array) -> pa.Array:
        hashes, offsets = arrays.from_list_array(hash_lists)
        found, indices = arrays.find_sorted(features, hashes.view(np.uint32))
        return arrays.to_list_array(
            indices.astype(np.int32), arrays.lengths_to_offsets(found)[offsets]
        )

    examples = feature_sets.select(
        "turn", "toxic", lookup_indices("set").alias("places")
    ).toArrow()
    rows = [indices.values.to_numpy() for indices in examples["places"]]
    order = np.argsort(examples["turn"].to_numpy(), kind="stable")
    return [rows[i] for i in order], examples["toxic"].to_numpy().astype(bool)[order]


def _select_features(
    feature_sets: DataFrame, toxic_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features selected for training, and their values.

    `toxic_share` is the fraction of all feature set entries that belong to toxic examples.
    """
    counts = (
        feature_sets.select("toxic", F.explode("set").alias("feature"))
        .groupBy("feature")
        .agg(
            F.count_if("toxic").alias("hits"),
            F.count_if(~F.col("toxic")).alias("misses"),
        )
        .filter("hits > 0 AND hits + misses >= 2")
        .selectExpr("feature", "int(hits)", "int(misses)")
    )
    signed_hashes, n_pos, n_neg = (
        column.to_numpy() for column in counts.toArrow().columns
    )
    order = np.argsort(signed_hashes.view(np.uint32))
    features = signed_hashes.view(np.uint32)[order]
    n_pos = n_pos[order]
    n_neg = n_neg[order]
    log_ratio = np.log(
        (n_pos / toxic_share + _PRIOR_DOCUMENTS)
        / (n_neg / (1 - toxic_share) + _PRIOR_DOCUMENTS)
    )
    return (
        features[log_ratio > 0],
        (log_ratio * np.where(features & 1, _PAIR_FEATURE_VALUE, 1))[log_ratio > 0],
    )


def _score_batch(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    features, offsets = _hashed_features(texts)
    prefilter = np.zeros(1 << (32 - _SCREEN_SHIFT), bool)
    prefilter[model.features >> _SCREEN_SHIFT] = True
    candidates = np.flatnonzero(prefilter[features >> _SCREEN_SHIFT])
    found, weight_indices = arrays.find_sorted(
        model.features, features.ravel()[candidates]
    )
    text_indices = (
        np.searchsorted(offsets, candidates[found] // features.shape[1], "right") - 1
    )
    # Deduplicate so that each feature counts once per text.
    text_indices, weight_indices = np.divmod(
        arrays.sorted_distinct(text_indices << 32 | weight_indices), 1 << 32
    )
    weight_sums = np.bincount(text_indices, model.weights[weight_indices], len(texts))
    return pa.array(_logistic(model.intercept + weight_sums))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
