"""Train a sparse logistic regression that predicts a paragraph's licence family from n-grams."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm.corpus import select_texts
from paystrata.llm.expressions import typed_literal, let, softmax, uniform_draw
from paystrata.llm.licence_texts import HARD_NEGATIVES, STOP_WORDS, TEMPLATES, Template
from paystrata.operators.reuse import materialize

UNKNOWN = "unknown"

# A fragment of a long template must share this many n-grams with it to reach full overlap.
_FRAGMENT_GRAMS = 12
# Augmented examples per template, with word dropout. Every fourth is held out for calibration.
_VARIANTS_PER_TEMPLATE = 16
_WORD_DROPOUT_RATE = 0.05
_WORDS_PER_LINE = 10
# Calibration search grid of (temperature, logit shift for the unknown class) pairs.
_CALIBRATION_GRID = list(
    product((0.5, 0.7, 1.0, 1.4, 2.0), (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0))
)


class LicenceModel(NamedTuple):
    """A linear classifier whose `weights` matrix has shape (len(grams), len(families)).

    The first family is `UNKNOWN`. Each entry in `templates` holds a family, a licence and n-grams.
    """

    families: list[str]
    grams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[dict]

    def logits(self, grams: Column) -> Column:
        """Compute each family's logit from an array of distinct n-grams."""
        vocabulary = typed_literal(self.grams, "array<string>")
        weight_matrix = typed_literal(self.weights, "array<array<double>>")

        def add_gram_weights(sums: Column, gram: Column) -> Column:
            row = F.element_at(
                weight_matrix, F.array_position(vocabulary, gram).cast("int")
            )
            return F.zip_with(sums, row, lambda acc, weight: acc + weight)

        known_grams = F.filter(grams, lambda gram: gram.isin(self.grams))
        return F.aggregate(
            known_grams,
            typed_literal(self.intercepts, "array<double>"),
            add_gram_weights,
        )


def fit_licence_model(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    separator: str = "\n",
    max_paragraphs: int = 1000,
    reg_param: float = 0.0005,
) -> LicenceModel:
    """Train a licence family classifier on augmented `templates` and negatives from `docs`.

    The unknown class is trained on hard negatives, single template words, and a sample of at most
    `max_paragraphs` paragraphs that resemble no template; an empty corpus adds no paragraphs.
    Mostly-L1 regularisation of strength `reg_param` zeroes most weights. The temperature and the
    unknown class's logit shift are then calibrated to minimise log loss on held-out examples.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *sorted({template.family for template in templates})]
    template_words = _tokenize_templates(spark, templates)
    template_grams = template_words.select(
        "family", "licence", ngrams(F.col("words")).alias("grams")
    )
    template_records = [row.asDict() for row in template_grams.collect()]
    vocabulary = sorted(
        {gram for template in template_records for gram in template["grams"]}
    )

    hard_negatives = _tokenize_templates(
        spark, [Template(UNKNOWN, "", text) for text in HARD_NEGATIVES]
    )
    unigrams = template_words.select(F.explode("words").alias("word")).distinct()
    negatives = _sample_negative_examples(
        docs, template_records, separator, max_paragraphs
    ).union(unigrams.select(F.array("word")))
    labelled_negatives = negatives.select(
        F.lit(UNKNOWN), "words", uniform_draw("fold", "words") < 0.25
    )
    examples = materialize(
        _augment_templates(template_words.union(hard_negatives))
        .union(labelled_negatives)
        .select(
            (F.array_position(F.lit(families), F.col("family")) - 1)
            .cast("int")
            .alias("label"),
            ngrams(F.col("words")).alias("grams"),
            "held_out",
        )
        # Only a few thousand rows, so sort them in one partition to make training deterministic.
        .repartition(1)
        .sortWithinPartitions("label", "grams", "held_out")
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=reg_param, elasticNetParam=0.8, maxIter=40
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter("NOT held_out")))
    coefficients = lr_model.coefficientMatrix.toArray().T.tolist()
    weights = {gram: row for gram, row in zip(vocabulary, coefficients) if any(row)}
    intercepts = lr_model.interceptVector.toArray().tolist()
    model = LicenceModel(
        families, list(weights), list(weights.values()), intercepts, template_records
    )
    return _calibrate_model(model, examples.filter("held_out"))


def split_paragraphs(docs: DataFrame, separator: str) -> DataFrame:
    """Return one row per paragraph, with its `doc_id`, `paragraph` index and `text`."""
    paragraphs = F.posexplode(F.split("text", separator)).alias("paragraph", "text")
    return select_texts(docs).select("doc_id", paragraphs)


def extract_words(text_col: str) -> Column:
    """Tokenize a text column into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)


def ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams after removing stop words."""

    def with_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams,
            lambda word, index: F.concat(word, F.lit(" "), F.get(unigrams, index + 1)),
        )
        return F.array_distinct(F.concat(unigrams, F.array_compact(bigrams)))

    return let(F.filter(words, lambda word: ~word.isin(STOP_WORDS)), with_bigrams)


def closest_template(grams: Column, templates: Column) -> Column:
    """Return a struct with the `overlap` (0 to 1) and `licence` of the best-matching template.

    Overlap is the fraction of the template's n-grams found in the paragraph, or the reverse when
    the paragraph is a fragment of the template. Ties are broken by most shared n-grams, then by
    shortest template.
    """

    def score_template(template: Column) -> Column:
        template_size = F.size(template["grams"])
        denominator = F.least(
            template_size, F.greatest(F.size(grams), F.lit(_FRAGMENT_GRAMS))
        )
        return let(
            F.size(F.array_intersect(grams, template["grams"])),
            lambda n_shared: F.struct(
                (n_shared / denominator).alias("overlap"),
                n_shared.alias("shared"),
                (-template_size).alias("brevity"),
                template["licence"].alias("licence"),
            ),
        )

    return F.array_max(F.transform(templates, score_template))


def template_array(templates: list[dict]) -> Column:
    """Convert a model's templates to an array literal."""
    return typed_literal(
        templates, "array<struct<family:string, licence:string, grams:array<string>>>"
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    records = [template._asdict() for template in templates]
    rows = typed_literal(
        records, "array<struct<family:string, licence:string, text:string>>"
    )
    return spark.tvf.inline(rows).withColumn("words", extract_words("text"))


def _augment_templates(templates: DataFrame) -> DataFrame:
    """Generate variants of each template with random word dropout.

    Some variants are one line of a wrapped clause, and some get a common copyright prefix.
    """

    def should_keep_word(word: Column, index: Column) -> Column:
        draw = F.pmod(F.xxhash64("text", "variant", word, index), F.lit(1000)) / 1000
        return (F.col("variant") == 0) | (draw >= _WORD_DROPOUT_RATE)

    is_line = (F.col("variant") % 5 == 2) & (F.size("words") >= 2 * _WORDS_PER_LINE)
    line_start = F.pmod(
        F.col("variant") - 2, F.greatest(F.size("words") - _WORDS_PER_LINE, F.lit(1))
    )
    line = F.slice("words", line_start + 1, _WORDS_PER_LINE)
    augmented = F.when(is_line, line).otherwise(F.filter("words", should_keep_word))
    needs_prefix = (F.col("variant") % 5 == 4) & (F.col("family") != UNKNOWN)
    prefixed = F.concat(F.lit(["copyright", "all", "rights", "reserved"]), augmented)
    words = F.when(needs_prefix, prefixed).otherwise(augmented)
    variant_ids = F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS_PER_TEMPLATE - 1)))
    return templates.withColumn("variant", variant_ids).select(
        "family", words.alias("words"), (F.col("variant") % 4 == 3).alias("held_out")
    )


def _sample_negative_examples(
    docs: DataFrame, templates: list[dict], separator: str, limit: int
) -> DataFrame:
    sampled_ids = (
        docs.select("doc_id").orderBy(uniform_draw("sample", "doc_id")).limit(limit)
    )
    sample = (
        split_paragraphs(
            select_texts(docs).join(F.broadcast(sampled_ids), "doc_id", "semi"),
            separator,
        )
        .orderBy(uniform_draw("sample", "doc_id", "paragraph", "text"))
        .limit(limit)
        .select(extract_words("text").alias("words"))
    )
    best_match = let(
        ngrams(F.col("words")),
        lambda grams: closest_template(grams, template_array(templates)),
    )
    return sample.filter(best_match["overlap"] < 0.4)


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    def calibrate_logit(logit: Column, class_index: Column) -> Column:
        temperature = F.col("setting")[0]
        shift = F.col("setting")[1]
        return logit / temperature + F.when(class_index == 0, shift).otherwise(0.0)

    loss = -F.log(
        softmax(F.transform("logits", calibrate_logit))[F.col("label")] + 1e-12
    )
    (temperature, shift), _ = (
        held_out.select("label", model.logits(F.col("grams")).alias("logits"))
        .withColumn(
            "setting",
            F.explode(typed_literal(_CALIBRATION_GRID, "array<array<double>>")),
        )
        .groupBy("setting")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss", "setting")
        .first()
    )
    weights = [
        [round(weight / temperature, 4) for weight in row] for row in model.weights
    ]
    intercepts = [round(intercept / temperature, 4) for intercept in model.intercepts]
    intercepts[0] += shift
    return model._replace(weights=weights, intercepts=intercepts)
