"""Classify documents by domain using naive Bayes over hashed words, in pure Spark SQL."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.corpus import count_by_label, sample_labelled_documents, select_texts
from paystrata.llm.expressions import softmax
from paystrata.operators.joins import lookup_side
from paystrata.operators.reuse import materialize

UNLABELLED = "unlabelled"

# Weight of the pooled word distribution that is interpolated into each domain's distribution.
_SMOOTHING = 0.1


class DomainModel(NamedTuple):
    """A naive Bayes model: `domains`, their log priors and their log likelihoods per word `bucket`."""

    domains: list[str]
    log_priors: list[float]
    buckets: int
    likelihoods: DataFrame


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    num_buckets: int = 1 << 16,
) -> DomainModel:
    """Fit a model on a sample of up to `max_documents`, where `labels` maps `doc_id` to `domain`.

    Null labels are ignored. With no training examples, the model has one domain, `unlabelled`.
    """
    domain_labels = labels.select("doc_id", F.col("domain").cast("string"))
    examples = materialize(
        sample_labelled_documents(docs, domain_labels, "domain", max_documents)
    )
    doc_counts = count_by_label(examples, "domain") or {UNLABELLED: 1}
    columns = _domain_columns(len(doc_counts))
    word_counts = materialize(
        examples.select("domain", F.explode(_words("text")).alias("word"))
        .groupBy(_hash_bucket("word", num_buckets))
        .agg(
            F.count("*"),
            *(F.count_if(F.col("domain") == domain) for domain in doc_counts),
        )
        .toDF("bucket", "all", *columns)
    )
    totals = word_counts.agg(
        *(F.sum(name).alias(name) for name in ["all", *columns])
    ).first()

    def relative_frequency(name: str) -> Column:
        return F.col(name) / (totals[name] or 1)

    background = _SMOOTHING * relative_frequency("all")
    smoothed = (
        F.log((1 - _SMOOTHING) * relative_frequency(name) + background)
        for name in columns
    )
    likelihoods = lookup_side(
        word_counts.select("bucket", *smoothed).toDF("bucket", *columns)
    )
    log_priors = [
        math.log(count / sum(doc_counts.values())) for count in doc_counts.values()
    ]
    return DomainModel(list(doc_counts), log_priors, num_buckets, likelihoods)


def compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each document's `doc_id`, `source`, `n_tokens` and `posterior` over the domains.

    Text is tokenized on ASCII whitespace and punctuation. Tokens are far from independent, so the
    mean log likelihood is scaled by only the square root of the token count. Null or empty texts
    have no tokens and get the priors. Rows are deduplicated on id, source and text.
    """
    columns = _domain_columns(len(model.domains))
    hashed_docs = select_texts(
        docs, F.col("source").cast("string"), F.xxhash64("text").alias("content")
    )
    words = hashed_docs.select(
        "doc_id",
        "source",
        "content",
        F.posexplode_outer(_words("text")).alias("place", "word"),
    )
    means = (
        words.withColumn("bucket", _hash_bucket("word", model.buckets))
        .join(model.likelihoods, "bucket", "left")
        .groupBy("doc_id", "source", "content")
        .agg(
            F.zeroifnull(F.max("place") + 1).cast("bigint").alias("n_tokens"),
            *(F.avg(F.zeroifnull(name)).alias(name) for name in columns),
        )
    )
    scores = (F.sqrt("n_tokens") * F.col(name) for name in columns)
    logits = F.array(*(prior + score for prior, score in zip(model.log_priors, scores)))
    return means.select(
        "doc_id", "source", "n_tokens", softmax(logits).alias("posterior")
    )


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[^\s\p{Punct}]+"), 0)


def _hash_bucket(word_col: str, num_buckets: int) -> Column:
    return F.pmod(F.hash(word_col), F.lit(num_buckets)).alias("bucket")


def _domain_columns(num_domains: int) -> list[str]:
    return [f"domain_{index}" for index in range(num_domains)]
