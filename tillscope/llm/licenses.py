"""Detect license notices with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over sparse word unigrams and bigrams predicts a paragraph's
license family, or ``unknown``. It is trained on templates augmented with word dropout, some mixed
with background text from the corpus, and its probabilities are calibrated on held-out examples.
A prediction is confirmed if the paragraph contains most of one of that family's templates.

Everything runs in the JVM, using built-in functions and Spark ML for training.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.corpus import bounded_sample, once, select_texts
from tillscope.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from tillscope.plans.lineage import ScratchTables

UNKNOWN = "unknown"
# A paragraph ends at a blank line, or at a line break after the end of a sentence.
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*+\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
WORD_BREAK = r"[^a-z0-9\p{L}]+"
# Words that carry no signal about a license unless paired with an informative word in a bigram.
STOP_WORDS = frozenset(
    "a all an and any are as at be by can for if in is it may no not of on one or that the this to"
    " v was with you 0 1 2 3 4".split()
)
AUGMENTED_COPIES = 24
WORD_DROPOUT_RATE = 0.12
TEMPERATURES = [0.25 * 1.25**step for step in range(13)]


@dataclass(frozen=True)
class LicenseModel:
    """Trained classifier. ``intercepts`` and each n-gram's ``weights`` hold one value per class."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: dict[str, list[float]]
    templates: Sequence[tuple[str, str]]
    temperature: float
    min_probability: float


def _literal_df(
    spark: SparkSession, rows: Sequence[Sequence], **column_types: str
) -> DataFrame:
    """Build a small DataFrame from a literal.

    Unlike ``createDataFrame``, this needs no Python workers on the executors.
    """
    records_json = json.dumps([dict(zip(column_types, row)) for row in rows])
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    records = F.from_json(F.lit(records_json), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), WORD_BREAK), "")


def _bigrams(words: Column) -> Column:
    pairs = F.zip_with(
        words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return F.array_distinct(F.array_compact(pairs))


def _ngrams(words: Column) -> Column:
    return F.array_union(words, _bigrams(words))


def _build_vocabulary(texts: Sequence[str]) -> list[str]:
    vocabulary = set()
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        ngrams = [*zip(words), *zip(words, words[1:])]
        vocabulary.update(
            " ".join(ngram) for ngram in ngrams if not STOP_WORDS.issuperset(ngram)
        )
    return sorted(vocabulary)


def _extract_paragraphs(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Tokenize paragraphs into ``words``, keeping those with at least one vocabulary feature.

    Checking unigrams is enough because every feature contains a known unigram.
    """
    unigrams = [ngram for ngram in vocabulary if " " not in ngram]

    def has_feature(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(unigrams))

    # Filter inside an array to tokenize each paragraph once; a row filter would tokenize it again.
    words = F.filter(F.array(_words(F.col("paragraph"))), has_feature)
    return (
        select_texts(docs)
        .select(
            "doc_id",
            F.posexplode(F.split("text", PARAGRAPH_BREAK)).alias(
                "paragraph_no", "paragraph"
            ),
        )
        .select("doc_id", "paragraph_no", F.explode(words).alias("words"))
    )


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    templates_df = _literal_df(spark, templates, family="string", text="string")
    return templates_df.select(
        "family", once(_words(F.col("text")), _bigrams).alias("bigrams")
    )


def _template_similarity(templates: Column, features: Column) -> Column:
    """Return the highest fraction of any template's bigrams contained in ``features``."""

    def compute_containment(bigrams: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(bigrams, features)), F.size(bigrams)
        )

    return F.array_max(F.transform(templates, compute_containment))


def _softmax_probability(
    logits: Column, target_logit: Column, temperature: Column | float
) -> Column:
    odds = F.transform(
        logits, lambda logit: F.exp((logit - target_logit) / temperature)
    )
    return 1 / F.aggregate(odds, F.lit(0.0), lambda total, value: total + value)


def _sample_background(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]],
    vocabulary: Sequence[str],
    max_rows: int,
) -> DataFrame:
    """Return the n-grams of up to ``max_rows`` sampled paragraphs that resemble no template."""
    template_bigrams = (
        _template_bigrams(docs.sparkSession, templates)
        .agg(F.collect_list("bigrams"))
        .scalar()
    )
    return (
        _extract_paragraphs(
            bounded_sample(select_texts(docs), "doc_id", max_rows), vocabulary
        )
        .withColumn("draw", F.xxhash64("doc_id", "paragraph_no"))
        .orderBy("draw")
        .limit(max_rows)
        .select(
            "draw",
            _ngrams(F.col("words")).alias("prose"),
            template_bigrams.alias("known"),
        )
        .filter(_template_similarity(F.col("known"), F.col("prose")) < 0.5)
        .drop("known")
    )


def _build_training_examples(labeled_df: DataFrame, background: DataFrame) -> DataFrame:
    """Augment labeled texts with word dropout, mixing about half with background text.

    The background paragraphs are also included on their own as negative examples.
    """
    sample_hash = F.col("draw")

    def should_keep_word(word: Column, pos: Column) -> Column:
        dropout_rate = WORD_DROPOUT_RATE * (F.col("copy") % 3) / 2
        return F.pmod(F.xxhash64(sample_hash, word, pos), 1000) >= 1000 * dropout_rate

    bucket = F.pmod(sample_hash, 2 * AUGMENTED_COPIES).alias("slot")
    background_by_bucket = background.groupBy(bucket).agg(
        F.min_by("prose", sample_hash).alias("prose")
    )
    augmented = (
        labeled_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(AUGMENTED_COPIES)))
        )
        .withColumn("draw", F.xxhash64("text", "copy"))
        .select(
            "label",
            sample_hash,
            bucket,
            F.filter(_words(F.col("text")), should_keep_word).alias("words"),
        )
        .join(
            F.broadcast(background_by_bucket.filter(F.col("slot") < AUGMENTED_COPIES)),
            "slot",
            "left",
        )
    )
    mixed_ngrams = F.array_union(
        _ngrams(F.col("words")), F.coalesce("prose", F.array())
    )
    return (
        augmented.select("label", sample_hash, mixed_ngrams.alias("ngrams"))
        .union(background.select(F.lit(0), sample_hash, "prose"))
        .withColumn("unseen", F.pmod(F.xxhash64(sample_hash), 4) == 0)
    )


def _calibrate(
    predictions: DataFrame, false_positive_rate: float
) -> tuple[float, float]:
    """Return the temperature that minimizes log loss, and a threshold limiting false positives."""
    logits, label = F.col("logits"), F.col("label")
    loss = -F.log(
        _softmax_probability(logits, logits[label], F.col("temperature")) + 1e-12
    )
    temperature_grid = predictions.withColumn(
        "temperature", F.explode(F.lit(TEMPERATURES))
    )
    losses = temperature_grid.groupBy("temperature").agg(F.sum(loss).alias("loss"))
    temperature = losses.orderBy("loss").head().temperature
    license_prob = _softmax_probability(
        logits, F.array_max(F.slice(logits, 2, F.size(logits))), temperature
    )
    threshold = (
        predictions.filter(label == 0)
        .agg(F.percentile(license_prob, 1 - false_positive_rate))
        .head()[0]
    )
    return temperature, max(threshold, 0.5)


def train(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    background_rows: int = 400,
    false_positive_rate: float = 0.02,
) -> LicenseModel:
    """Train the classifier on (family, text) ``templates``, with negatives sampled from ``docs``.

    At most ``background_rows`` corpus paragraphs are used as ``unknown`` examples. The probability
    threshold for predicting a family is set so that at most ``false_positive_rate`` of the held-out
    ``unknown`` examples reach it.
    """
    classes = [UNKNOWN, *sorted({family for family, _ in templates})]
    labeled_rows = [(classes.index(family), text) for family, text in templates]
    labeled_rows += [(0, text) for text in HARD_NEGATIVES]
    vocabulary = _build_vocabulary([text for _, text in labeled_rows])
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    labeled_df = _literal_df(
        docs.sparkSession, labeled_rows, label="int", text="string"
    )
    with ScratchTables() as scratch:
        background = scratch.table(
            _sample_background(docs, templates, vocabulary, background_rows)
        )
        examples = scratch.table(
            vectorizer.transform(_build_training_examples(labeled_df, background)).drop(
                "ngrams"
            )
        )
        estimator = LogisticRegression(regParam=1e-4, standardization=False, maxIter=40)
        lr_model = estimator.setFamily("multinomial").fit(
            examples.filter(~F.col("unseen"))
        )
        holdout_predictions = lr_model.transform(examples.filter("unseen"))
        logits = holdout_predictions.select(
            "label", vector_to_array(F.col("rawPrediction")).alias("logits")
        )
        calibration = _calibrate(logits, false_positive_rate)
    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(5).tolist())
    )
    intercepts = lr_model.interceptVector.toArray().round(5).tolist()
    return LicenseModel(classes, intercepts, weights, templates, *calibration)


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Return one row per paragraph with a predicted license, omitting ``unknown`` paragraphs.

    The columns are ``doc_id``, ``paragraph_no``, ``family``, ``probability``, ``similarity`` to the
    family's nearest template, and ``confirmed`` (whether it reaches ``min_similarity``).
    """
    spark, logits = docs.sparkSession, F.col("logits")
    weights = _literal_df(
        spark, list(model.weights.items()), ngram="string", weights="array<double>"
    )
    informative_bigrams = F.filter(
        "bigrams",
        lambda bigram: F.exists(F.split(bigram, " "), lambda w: ~w.isin(*STOP_WORDS)),
    )
    templates = (
        _template_bigrams(spark, model.templates)
        .groupBy("family")
        .agg(F.collect_list(informative_bigrams).alias("templates"))
    )
    class_logits = [
        F.sum(F.col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    ]
    top_class_pos = F.array_position(logits, F.col("top")).cast("int")
    return (
        _extract_paragraphs(docs, list(model.weights))
        .select(
            "doc_id", "paragraph_no", F.explode(_ngrams(F.col("words"))).alias("ngram")
        )
        .join(F.broadcast(weights), "ngram", "left_semi")
        # Shuffle only in-vocabulary n-grams, and deduplicate so that repeated rows count once.
        .repartition("doc_id", "paragraph_no")
        .distinct()
        .join(F.broadcast(weights), "ngram")
        .groupBy("doc_id", "paragraph_no")
        .agg(
            F.array(*class_logits).alias("logits"),
            F.collect_list("ngram").alias("features"),
        )
        .withColumn("top", F.array_max(logits))
        .withColumn("family", F.element_at(F.lit(list(model.classes)), top_class_pos))
        .withColumn(
            "probability", _softmax_probability(logits, F.col("top"), model.temperature)
        )
        .filter(F.col("probability") >= model.min_probability)
        .join(F.broadcast(templates), "family")
        .withColumn(
            "similarity", _template_similarity(F.col("templates"), F.col("features"))
        )
        .withColumn("confirmed", F.col("similarity") >= min_similarity)
        .select(
            "doc_id", "paragraph_no", "family", "probability", "similarity", "confirmed"
        )
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each row's ``license``, its ``probability``, and all confirmed ``families``.

    The license is the confirmed family with the highest template similarity, with ties broken by
    probability. It is ``unknown`` if no family is confirmed, as for an empty text. ``unconfirmed``
    lists the other predicted families for review.
    """
    confirmed = F.col("confirmed")
    family = F.col("family")
    doc_predictions = (
        classify_paragraphs(docs, model)
        .groupBy("doc_id")
        .agg(
            F.max(
                F.when(confirmed, F.struct("similarity", "probability", family))
            ).alias("best"),
            F.sort_array(F.collect_set(F.when(confirmed, family))).alias("families"),
            F.sort_array(F.collect_set(family)).alias("predicted"),
        )
    )
    return (
        select_texts(docs)
        .join(doc_predictions, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
            "best.probability",
            F.coalesce("families", F.array()).alias("families"),
            F.coalesce(F.array_except("predicted", "families"), F.array()).alias(
                "unconfirmed"
            ),
        )
    )
