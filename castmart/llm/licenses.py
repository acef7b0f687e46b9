"""Detect licence notices in documents without running Python on the executors.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph to a
licence family or to the class ``unknown``. The odds of that class are calibrated on a holdout
set. A prediction is *confirmed* if the paragraph also contains most of the bigrams of one of
that family's notices. Training uses Spark ML, and inference is pure Spark SQL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from castmart.llm.constants import nested_literal
from castmart.llm.license_notices import STOP_WORDS, HARD_NEGATIVES, NOTICES, PREAMBLES
from castmart.llm.sampling import bounded_sample
from castmart.operators.skew import LookupTable
from castmart.runtime.scratch import pin

UNKNOWN = "unknown"
# A line break ends a paragraph, unless the next line continues in lower case.
PARAGRAPH_BREAK = r"\n(?![ \t#*/]*\p{Ll})"

_NESTED_ARRAY_TYPE = "array<array<string>>"
_N_VARIANTS = 24
_HOLDOUT_START = 18
_WORD_DROPOUT_RATE = 0.08


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier. Its size depends on the notices, not on the corpus.

    ``weights`` (by n-gram) and ``biases`` are log-odds relative to ``unknown``, one for each of the
    ``families``. ``templates`` holds the family and bigrams of each notice. The odds that a
    paragraph belongs to any known family are calibrated by ``scale`` and ``shift``.
    """

    families: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    biases: Sequence[float]
    templates: Sequence[tuple[str, Sequence[str]]]
    scale: float = 1.0
    shift: float = 0.0


def train_license_model(
    docs: DataFrame,
    text: str = "text",
    *,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    background_size: int = 2_000,
) -> LicenseModel:
    """Train a licence classifier on augmented variants of each family's ``notices``.

    The unknown class is trained on hard negatives and on up to ``background_size`` paragraphs that
    resemble no notice, sampled from at most that many texts in ``docs``. ``docs`` may be empty.
    """
    spark = docs.sparkSession
    families = sorted(notices)
    labelled = [(family, line) for family in families for line in notices[family]]
    labelled += [(UNKNOWN, line) for line in HARD_NEGATIVES]
    lines = _create_literal_df(spark, labelled, "family string, line string")

    positives = lines.filter(col("family") != UNKNOWN).select(
        "family", _extract_ngrams(_tokenize(col("line")))
    )
    features = [
        (family, [g for g in ngrams if _extract_keywords(g)])
        for family, ngrams in positives.collect()
    ]
    vocabulary = sorted({ngram for _, ngrams in features for ngram in ngrams})
    templates = [
        (family, [g for g in ngrams if " " in g] or ngrams)
        for family, ngrams in features
    ]

    texts = bounded_sample(docs.select(col(text).alias("text")), background_size)
    coverage = _template_coverage(
        nested_literal([bigrams for _, bigrams in templates], _NESTED_ARRAY_TYPE)
    )
    negatives = pin(_extract_paragraph_features(texts, [], vocabulary)).filter(
        coverage < 0.5
    )
    background = bounded_sample(negatives, background_size).select(
        lit(UNKNOWN).alias("family"),
        pmod(F.hash("paragraph", "features"), lit(_N_VARIANTS)).alias("variant"),
        "features",
    )
    examples = pin(
        _generate_variants(lines, vocabulary).unionByName(background).coalesce(1)
    )

    is_holdout = col("variant") >= _HOLDOUT_START
    weights, biases = _fit(examples.filter(~is_holdout), families, vocabulary)
    uncalibrated = LicenseModel(families, weights, biases, templates)
    return _calibrate(examples.filter(is_holdout), uncalibrated)


def find_notices(
    docs: DataFrame, model: LicenseModel, min_coverage: float = 0.7
) -> DataFrame:
    """Return one row per paragraph of ``docs`` (doc_id, text) with a notice probability above 0.5.

    Each row has the zero-based ``paragraph`` index, the ``family``, its ``probability``, the
    ``coverage`` of that family's closest notice, and a ``confirmed`` flag that is set if coverage
    reaches ``min_coverage``. Ties are broken by family name. Null and empty texts produce no rows,
    and duplicate rows count once.
    """
    keys = ["doc_id", "paragraph", "features"]
    paragraphs = _extract_paragraph_features(
        docs.select("doc_id", "text"), ["doc_id"], model.weights
    )
    scored = _compute_logits(paragraphs.distinct(), keys, model)

    known_prob = _known_probability(lit(model.scale), lit(model.shift))
    best_idx = (array_position("logits", array_max("logits")) - 1).cast("int")
    by_family = [
        [bigrams for name, bigrams in model.templates if name == f]
        for f in model.families
    ]
    coverage = _template_coverage(
        nested_literal(by_family, f"array<{_NESTED_ARRAY_TYPE}>")[best_idx]
    )
    return scored.filter(known_prob > 0.5).select(
        "doc_id",
        "paragraph",
        lit(list(model.families))[best_idx].alias("family"),
        (known_prob * exp(array_max("logits") - col("known_odds"))).alias(
            "probability"
        ),
        coverage.alias("coverage"),
        (coverage >= min_coverage).alias("confirmed"),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_coverage: float = 0.7
) -> DataFrame:
    """Detect the licence of each row of ``docs`` (doc_id, text) from the notices in its full text.

    ``license`` is the family of the most probable confirmed notice, with its ``probability`` and
    ``paragraph``. If none is confirmed, it is ``unknown`` and those two are null. ``families``
    lists every confirmed family, and ``n_unconfirmed`` counts the paragraphs that need manual
    review. Rows with the same id, including null, get the same result. Other columns are ignored.
    """
    confirmed = col("confirmed")
    sort_key = struct("probability", (-col("paragraph")).alias("earliness"), "family")
    summary = find_notices(docs, model, min_coverage).groupBy("doc_id")
    summary = summary.agg(
        F.max(when(confirmed, sort_key)).alias("best"),
        sort_array(collect_set(when(confirmed, col("family")))).alias("families"),
        count_if(~confirmed).alias("n_unconfirmed"),
    )
    return (
        LookupTable(summary, ["doc_id"])
        .attach(docs.select("doc_id"))
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("license"),
            "best.probability",
            (-col("best.earliness")).alias("paragraph"),
            coalesce("families", array()).alias("families"),
            coalesce("n_unconfirmed", lit(0)).alias("n_unconfirmed"),
        )
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams."""
    bigrams = zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda left, right: concat_ws(" ", left, right),
    )
    return array_union(words, bigrams)


def _extract_keywords(ngram: str) -> list[str]:
    """Return the words of an n-gram, excluding stop words and numbers."""
    return [
        word for word in ngram.split() if word not in STOP_WORDS and not word.isdigit()
    ]


def _match_ngrams(function_name: str, column: str, ngrams: Iterable[str]) -> Column:
    """Apply ``filter`` or ``exists`` with a hash set lookup. N-grams must not contain quotes."""
    in_list = ", ".join(f"'{ngram}'" for ngram in sorted(ngrams))
    return expr(f"{function_name}({column}, gram -> gram IN ({in_list}))")


def _extract_paragraph_features(
    docs: DataFrame, keys: list[str], vocabulary: Iterable[str]
) -> DataFrame:
    """Extract ``features`` per ``paragraph``. Those with none are dropped, being always unknown."""
    keywords = {keyword for ngram in vocabulary for keyword in _extract_keywords(ngram)}
    paragraphs = posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "line")
    return (
        docs.select(*keys, paragraphs)
        .withColumn("words", _tokenize(col("line")))
        .filter(_match_ngrams("exists", "words", keywords))
        .withColumn("grams", _extract_ngrams(col("words")))
        .select(
            *keys,
            "paragraph",
            _match_ngrams("filter", "grams", vocabulary).alias("features"),
        )
    )


def _generate_variants(lines: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Augment each line with each preamble, once intact and then with word dropout."""
    variant = col("variant")
    preamble = lit(list(PREAMBLES))[variant % len(PREAMBLES)]
    # Hard negatives get no preamble: "All rights reserved" would turn them into real notices.
    preamble = when(col("family") != UNKNOWN, preamble)

    def should_keep_word(_: Column, position: Column) -> Column:
        random_value = pmod(F.hash("line", variant, position), lit(1000)) / 1000
        return (variant < len(PREAMBLES)) | (random_value >= _WORD_DROPOUT_RATE)

    return (
        lines.withColumn("variant", explode(sequence(lit(0), lit(_N_VARIANTS - 1))))
        .withColumn(
            "words",
            F.filter(_tokenize(concat_ws(" ", preamble, "line")), should_keep_word),
        )
        .withColumn("grams", _extract_ngrams(col("words")))
        .select(
            "family",
            "variant",
            _match_ngrams("filter", "grams", vocabulary).alias("features"),
        )
    )


def _fit(
    examples: DataFrame, families: list[str], vocabulary: list[str]
) -> tuple[dict[str, list[float]], list[float]]:
    """Fit an elastic-net model and return n-gram weights and biases relative to ``unknown``."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "features", "vector", binary=True
    )
    label = array_position(lit(families), col("family")).cast("double")
    estimator = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=0.001,
        elasticNetParam=0.3,
        maxIter=40,
    )
    model = estimator.fit(vectorizer.transform(examples.withColumn("label", label)))

    def subtract_unknown(values: Iterable[float]) -> list[float]:
        unknown, *known = map(float, values)
        return [value - unknown for value in known]

    weights = map(subtract_unknown, model.coefficientMatrix.toArray().T)
    return dict(zip(vocabulary, weights)), subtract_unknown(
        model.interceptVector.toArray()
    )


def _compute_logits(df: DataFrame, keys: list[str], model: LicenseModel) -> DataFrame:
    """Compute per-family ``logits`` and their log-sum-exp ``known_odds``. Rows must be distinct."""
    weights_df = _create_literal_df(
        df.sparkSession, model.weights.items(), "gram string, by array<double>"
    )
    terms = df.withColumn("gram", explode("features")).join(
        broadcast(weights_df), "gram"
    )
    logits = [
        F.sum(col("by")[family_idx]) + bias
        for family_idx, bias in enumerate(model.biases)
    ]
    max_logit = array_max("logits")
    sum_exp = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    scored = terms.groupBy(*keys).agg(array(*logits).alias("logits"))
    return scored.withColumn("known_odds", max_logit + log(sum_exp))


def _known_probability(scale: Column, shift: Column) -> Column:
    return 1 / (1 + exp(-scale * col("known_odds") - shift))


def _calibrate(holdout_df: DataFrame, model: LicenseModel) -> LicenseModel:
    """Platt-scale the unknown class, using the scale and shift that minimise holdout log loss."""
    example_counts = holdout_df.groupBy("family", "features").count()
    known_prob = _known_probability(col("scale") / 4, col("shift") / 2)
    likelihood = when(col("family") == UNKNOWN, 1 - known_prob).otherwise(known_prob)
    best = (
        _compute_logits(example_counts, example_counts.columns, model)
        .withColumn("scale", explode(sequence(lit(2), lit(8))))
        .withColumn("shift", explode(sequence(lit(-8), lit(8))))
        .groupBy("scale", "shift")
        .agg(F.sum(-col("count") * log(likelihood + 1e-9)).alias("loss"))
        .orderBy("loss", "scale", "shift")
        .first()
    )
    return replace(model, scale=best.scale / 4, shift=best.shift / 2)


def _template_coverage(templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams present in ``features``."""
    return array_max(
        transform(
            templates,
            lambda bigrams: try_divide(
                size(array_intersect(bigrams, "features")), size(bigrams)
            ),
        )
    )


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    records = nested_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(records))
