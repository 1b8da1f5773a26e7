"""Detect licence notices in documents using only Spark SQL, without shuffling any text.

A trained classifier predicts each paragraph's licence family. Matching against that family's
templates then confirms the prediction and identifies the exact licence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.expressions import typed_literal, let, argmax_label, softmax
from paystrata.llm.licence_model import (
    UNKNOWN,
    LicenceModel,
    closest_template,
    ngrams,
    split_paragraphs,
    template_array,
    extract_words,
)
from paystrata.llm.licence_texts import FAMILIES_BY_TERMS


def detect_licence_notices(
    docs: DataFrame,
    model: LicenceModel,
    separator: str = "\n",
    min_overlap: float = 0.6,
) -> DataFrame:
    """Split texts on the `separator` regex and return paragraphs classified as a known family.

    Returns `doc_id`, zero-based `paragraph`, `text`, `family`, `probability`, and the `licence` and
    `overlap` of the family's closest template. `confirmed` is true when `overlap >= min_overlap`.

    Null and empty texts produce no notices. Ties resolve to the unknown class first, then
    alphabetically. Rows are processed independently, so duplicate rows produce duplicate notices.
    """
    # Prefilter by keyword: the model is sparse, so other paragraphs would get only the intercepts.
    keywords = sorted({max(gram.split(), key=len) for gram in model.grams})
    candidates = split_paragraphs(docs, separator).filter(
        F.exists(extract_words("text"), lambda word: word.isin(keywords))
    )
    prediction = let(
        softmax(model.logits(ngrams(extract_words("text")))),
        lambda probabilities: F.struct(
            argmax_label(model.families, probabilities).alias("family"),
            F.array_max(probabilities).alias("probability"),
        ),
    )
    known_predictions = F.filter(F.array(prediction), lambda x: x["family"] != UNKNOWN)
    family_templates = F.filter(
        template_array(model.templates), lambda x: x["family"] == F.col("family")
    )
    best_match = let(
        ngrams(extract_words("text")),
        lambda grams: closest_template(grams, family_templates),
    )
    return (
        candidates.select("*", F.inline(known_predictions))
        .withColumn("closest", F.explode(F.array(best_match)))
        .select("*", "closest.licence", "closest.overlap")
        .withColumn("confirmed", F.col("overlap") >= min_overlap)
        .drop("closest")
    )


def summarise_licences(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Aggregate the output of `detect_licence_notices` to one row per distinct `doc_id`.

    `family`, `licence`, `terms` and `probability` come from the most restrictive confirmed notice,
    with ties broken by highest probability. If there is none, family and terms are `unknown`.
    `licences` lists all confirmed licences, and `n_confirmed` and `n_unconfirmed` count paragraphs.
    Duplicate rows count once, and rows with a null id are treated as one document.
    """
    restrictiveness_by_family = {
        family: {"rank": rank, "terms": terms}
        for rank, (terms, families) in enumerate(FAMILIES_BY_TERMS.items())
        for family in families
    }
    restrictiveness = typed_literal(
        restrictiveness_by_family, "map<string, struct<rank:int, terms:string>>"
    )[F.col("family")]
    notice = F.struct(
        restrictiveness.alias("grade"), "probability", "family", "licence"
    )
    is_confirmed = F.col("confirmed")
    return (
        notices.drop("text")
        .distinct()
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max(F.when(is_confirmed, notice)).alias("strictest"),
            F.array_sort(F.collect_set(F.when(is_confirmed, F.col("licence")))).alias(
                "licences"
            ),
            F.count_if(is_confirmed).alias("n_confirmed"),
            F.count_if(~is_confirmed).alias("n_unconfirmed"),
        )
        .select(
            "doc_id",
            F.coalesce("strictest.family", F.lit(UNKNOWN)).alias("family"),
            "strictest.licence",
            F.coalesce("strictest.grade.terms", F.lit(UNKNOWN)).alias("terms"),
            "strictest.probability",
            "licences",
            "n_confirmed",
            "n_unconfirmed",
        )
    )
