"""Queries that run the corpus operators with production settings on a directory of input tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), which
holds annotations for a subset of the documents, and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.corpus import assign_fold, select_texts, configure_arrow_batch_size
from paystrata.llm.domains import fit_domain_model
from paystrata.llm.embedding_dedup import find_near_duplicate_vectors
from paystrata.llm.jaccard import jaccard_join
from paystrata.llm.language import fit_language_model, identify_languages
from paystrata.llm.licence_model import fit_licence_model
from paystrata.llm.licences import detect_licence_notices, summarise_licences
from paystrata.llm.mixing import Mix, mix_to_targets, temperature_weights
from paystrata.llm.packing import split_into_pieces, pack_pieces
from paystrata.llm.sharding import assign_shards, link_duplicate_texts
from paystrata.llm.token_files import read_token_files, write_token_files
from paystrata.llm.tokens import WORD_CACHE_SIZE, Encoder, resolve_tokenizer_path
from paystrata.llm.toxicity import fit_toxicity_model, score_toxicity
from paystrata.sources.folders import new_scratch_path
from paystrata.sources.inputs import read_input_with_inferred_schema

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
NUM_SHARDS = 24

# End-of-document token ids for token files and packed sequences, respectively.
_STORED_END, _PACKED_END = 1, 0


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's position and checksum."""
    path = new_scratch_path(spark, "tokens")
    encoder = Encoder(spark, resolve_tokenizer_path(TOKENIZER), _STORED_END)
    write_token_files(_read_documents(spark, data_dir), path, encoder, SEQUENCE_LENGTH)
    stored_tokens = read_token_files(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece when packed into 2,048-token sequences."""
    pieces = build_checksummed_pieces(_read_documents(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = fit_toxicity_model(
        docs,
        read_input_with_inferred_schema(spark, data_dir, "labels").filter(~held_out),
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards with balanced row counts, colocating duplicate texts.

    `size` is the row size in bytes: its text plus an eight-byte id. Shards are balanced by row
    count rather than by key, so `grown_shard` (the row's shard if one more were added) is null.
    """
    docs = _read_documents(spark, data_dir)
    doc_metadata = select_texts(docs).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 8).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    assignments = doc_metadata.join(
        assign_shards(docs, link_duplicate_texts(docs), NUM_SHARDS), "doc_id"
    )
    return assignments.distinct().withColumn("grown_shard", F.lit(None).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold(3) == 1
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document declares and the strictest terms among them."""
    docs = _read_documents(spark, data_dir)
    summary = summarise_licences(
        docs, detect_licence_notices(docs, fit_licence_model(docs))
    )
    return summary.withColumn("licences", F.array_join("licences", ", "))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors linked by cosine similarity >= 0.9 and pick one to keep per cluster."""
    return find_near_duplicate_vectors(
        read_input_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.9
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.9 on their 3-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir), width=3, threshold=0.9)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate in a rebalanced mix of the same size as the corpus."""
    docs, labels = (
        read_input_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    doc_rates = build_tempered_mix(docs, labels, budget=1.0, max_rate=4.0).documents
    return doc_rates.withColumn("posterior", F.array_max("posterior"))


def build_checksummed_pieces(
    docs: DataFrame, word_cache_size: int = WORD_CACHE_SIZE
) -> DataFrame:
    """Split documents into pieces that fit in a sequence and add a checksum of their token ids."""
    encoder = Encoder(
        docs.sparkSession,
        resolve_tokenizer_path(TOKENIZER),
        _PACKED_END,
        word_cache_size,
    )
    return split_into_pieces(docs, encoder, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def build_tempered_mix(
    docs: DataFrame,
    labels: DataFrame,
    budget: float,
    max_rate: float,
    grow: bool = False,
) -> Mix:
    """Build a mix that weights domains and sources by the square roots of their sizes.

    The domains are the languages of the documents labelled as high quality.
    """
    high_quality_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    domains = docs.selectExpr("doc_id", "lang AS domain").join(
        high_quality_ids, "doc_id", "semi"
    )
    model = fit_domain_model(docs, domains)
    return mix_to_targets(
        docs,
        model,
        temperature_weights(0.5),
        temperature_weights(0.5),
        budget,
        max_rate,
        grow=grow,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_input_with_inferred_schema(spark, data_dir, "documents")
