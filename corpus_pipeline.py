"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last only filter rows and preserve the input schema. An empty input produces an
empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from paystrata.llm.corpus import (
    filter_documents_by_id,
    release_driver_memory,
    configure_arrow_batch_size,
)
from paystrata.llm.jaccard import jaccard_join
from paystrata.llm.language import fit_language_model, predict_language
from paystrata.llm.packing import pack_pieces
from paystrata.llm.queries import (
    SEQUENCE_LENGTH,
    build_checksummed_pieces,
    build_tempered_mix,
)
from paystrata.llm.toxicity import THRESHOLD, fit_toxicity_model, toxicity_score
from paystrata.operators.reuse import materialize
from paystrata.sources.inputs import read_input_with_inferred_schema

# Set below 0.5 to keep documents that are split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4
# Minimum token budget as a fraction of the corpus, even if a small group then misses its target.
MIN_MIX_BUDGET = 0.55
# By the last stage, joins have grown the JVM heap to its limit, leaving little memory for Python.
WORD_CACHE_SIZE = 150_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents that score at least `MIN_LANGUAGE_SCORE` for a language the model knows.

    Documents whose text is null or has no letters are dropped. The `lang` column is only used as a
    training label and may be null.
    """
    _begin_stage(spark)
    prediction = predict_language("text", fit_language_model(docs))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep all documents if there are no labelled examples."""
    _begin_stage(spark)
    model = fit_toxicity_model(
        docs, read_input_with_inferred_schema(spark, data_dir, "labels")
    )
    return docs.filter(toxicity_score("text", model) < THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each cluster's lowest id.

    Documents without words are not treated as duplicates of each other. Repeated rows are kept
    once, and rows with a null id are dropped.
    """
    _begin_stage(spark)
    clusters = jaccard_join(docs, width=5, threshold=0.8)
    return filter_documents_by_id(docs, clusters.filter("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and domains to rebalance the corpus. Null sources form one group.

    The sample is as large as the target shares allow without upsampling, so a balanced corpus is
    kept in full.
    """
    _begin_stage(spark)
    labels = read_input_with_inferred_schema(spark, data_dir, "labels")
    mix = build_tempered_mix(docs, labels, MIN_MIX_BUDGET, max_rate=1.0, grow=True)
    return filter_documents_by_id(docs, mix.documents.filter("copies > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    _begin_stage(spark)
    return pack_pieces(
        build_checksummed_pieces(docs, WORD_CACHE_SIZE), SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_input_with_inferred_schema(spark, data_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, data_dir))
    return docs


def _begin_stage(spark: SparkSession) -> None:
    configure_arrow_batch_size(spark)
    release_driver_memory(spark)
