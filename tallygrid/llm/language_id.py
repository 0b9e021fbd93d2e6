"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed character n-grams of the full text. The classifiers within a family
are trained only on its languages, so they learn the features that distinguish closely related languages.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnotnull, row_number, xxhash64

from tallygrid.llm.tasks import (
    to_list_array,
    map_groups,
    map_text_slices,
    lengths_to_offsets,
    prepare_tasks,
)
from tallygrid.llm.text import text_or_empty
from tallygrid.operators.joins import broadcast_if_small
from tallygrid.operators.reuse import checkpoint_to_parquet, checkpoint_with_metrics

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 3
# Each sampled text is augmented with excerpts of these lengths, so that the model also recognises short texts.
EXCERPT_CHARS = (30, 150)
# Sigmoid slope that maps an SVM margin of 1 to a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0

_CHARS_PER_CHUNK = 1 << 20
_CLASS_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "contest": pa.int64(),
        "lang": pa.string(),
        "sign": pa.int32(),
        "quota": pa.int32(),
    }
)

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes, stored as a weight column. A positive margin favours the first class."""

    classes: Sequence[str]
    weights: np.ndarray

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(len(self.classes), 1)

    def winner(self, features: Features) -> tuple[str, float]:
        """Return the class with the largest minimum margin and its confidence. Ties go to the first class."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        buckets, values = features
        margin_matrix = np.full((len(self.classes),) * 2, np.inf)
        margin_matrix[self._pairs] = margins = values @ self.weights.take(
            buckets, axis=0
        )
        margin_matrix[self._pairs[::-1]] = -margins
        min_margins = margin_matrix.min(axis=1)
        return (
            self.classes[min_margins.argmax()],
            (1 + math.tanh(CONFIDENCE_SLOPE * min_margins.max() / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        features = extract_text_features(text)
        if not len(features[0]) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        family, family_confidence = self.families.winner(features)
        language, confidence = self.languages[family].winner(features)
        return language, family_confidence * confidence


def extract_text_features(text: str) -> Features:
    """Return the hash buckets of the text's n-grams and the square roots of their relative frequencies.

    N-grams consist of letters and word boundaries. Both arrays are empty if the text has no letters.
    """
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        lowered = f" {text[start : start + _CHARS_PER_CHUNK].lower()} "
        letters = _letter_lookup_table().take(
            np.frombuffer(lowered.encode("utf-32-le"), "<u4")
        )
        ngram_hashes = [np.zeros(len(letters) + 1, np.uint32)]
        for offset in range(MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ letters[offset:]) * np.uint32(0x9E3779B1)
            )
        counts += np.bincount(
            np.concatenate(ngram_hashes[1:]) >> (32 - FEATURE_BITS),
            minlength=len(counts),
        )
    # Skip bucket 0, which all n-grams without a letter hash to.
    buckets = np.flatnonzero(counts[1:] > 0) + 1
    return buckets, np.sqrt(counts[buckets] / max(counts[buckets].sum(), 1)).astype(
        np.float32
    )


def train_language_model(
    labelled_df: DataFrame,
    sample_size: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    cost: float = 4.0,
) -> LanguageModel:
    """Train a language identification model on ``(doc_id, text, lang)``.

    The id is only used for sampling. Rows with no label or no letters are ignored. Training uses at most
    ``sample_size`` texts per language, and about as many per class of each binary classifier. Each classifier is fitted
    in a single task and takes 64 KB, so model size depends on the number of languages and not on the corpus size.
    """
    examples = _build_training_examples(labelled_df, sample_size)
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(
        row.lang for row in examples.select("lang").distinct().collect()
    ):
        languages_by_family.setdefault(
            family_by_language.get(language, f"only {language}"), []
        ).append(language)

    class_sets = [
        list(languages_by_family.values()),
        *(
            [[language] for language in languages]
            for languages in languages_by_family.values()
        ),
    ]
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    weights = _fit_binary_classifiers(examples, class_pairs, sample_size, cost)
    family_weights, *language_weights = np.split(
        weights,
        lengths_to_offsets([math.comb(len(classes), 2) for classes in class_sets])[
            1:-1
        ],
    )
    return LanguageModel(
        OneVsOneClassifier(list(languages_by_family), family_weights.T.copy()),
        {
            family: OneVsOneClassifier(languages, w.T.copy())
            for (family, languages), w in zip(
                languages_by_family.items(), language_weights
            )
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, based only on its full text, regardless of length.

    The score, from 0 to 1, is the product of the family and language confidences. It ranks predictions but is not
    calibrated. The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ids may be null or duplicated. Empty input gives empty output.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose text contains a letter and scores at least ``min_score``, with all their columns.

    A model with no languages cannot score texts, so in that case only rows without letters are dropped.
    """
    docs_with_letters = docs.filter(_has_letter())
    return (
        docs_with_letters.filter(
            _predict_language(docs.sparkSession, model)["score"] >= min_score
        )
        if model.languages
        else docs_with_letters
    )


def fit_svm(
    examples: Sequence[Features],
    labels: Sequence[int],
    cost: float,
    max_epochs: int = 20,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Every example must have unit L2 norm.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (buckets, values), label, dual = examples[i], labels[i], duals[i]
            duals[i] = min(
                max(dual + 1 - label * float(weights.take(buckets) @ values), 0), cost
            )
            if step := duals[i] - dual:
                weights[buckets] += label * step * values
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


@cache
def _letter_lookup_table() -> np.ndarray:
    """Return a table that maps each letter's code point to itself and every other code point to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_tasks(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_model.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict(text_or_empty())


def _build_training_examples(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return ``(lang, rank, variant, buckets, values)`` for the sampled texts and their excerpts."""
    valid_df = labelled_df.filter(isnotnull("lang") & _has_letter()).select(
        col("lang").cast("string"),
        "text",
        (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw"),
    )
    # Downsample by hash first, so the window ranks only about 2 * sample_size rows even for very frequent languages.
    counts, language_count = checkpoint_with_metrics(
        valid_df.groupBy("lang").count(), count("*")
    )
    sample = (
        valid_df.join(broadcast_if_small(counts, language_count), "lang")
        .filter(col("draw") * col("count") <= 2 * sample_size)
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= sample_size)
        .select("lang", "rank", "text")
    )

    def featurise(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, variants, features = [], [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            middle = len(text) // 2
            for variant, excerpt in enumerate(
                [text, *(text[middle : middle + size] for size in EXCERPT_CHARS)]
            ):
                row_indices.append(row_index)
                variants.append(variant)
                features.append(extract_text_features(excerpt))
        offsets = lengths_to_offsets([len(buckets) for buckets, _ in features])
        buckets, values = (
            to_list_array(np.concatenate(column), offsets) for column in zip(*features)
        )
        keys = {name: batch[name].take(row_indices) for name in ("lang", "rank")}
        return pa.record_batch(
            {**keys, "variant": variants, "buckets": buckets, "values": values}
        )

    schema = (
        "lang string, rank int, variant long, buckets array<long>, values array<float>"
    )
    return checkpoint_to_parquet(
        map_text_slices(sample, featurise, schema).filter(F.size("buckets") > 0)
    )


def _fit_binary_classifiers(
    examples: DataFrame,
    class_pairs: list[tuple[list[str], ...]],
    sample_size: int,
    cost: float,
) -> np.ndarray:
    """Fit an SVM for each pair of classes, where a class is a list of languages. Return one row of weights per pair."""
    assignments = [
        {
            "contest": pair_id,
            "lang": language,
            "sign": sign,
            "quota": math.ceil(sample_size / len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for language in languages
    ]
    # Use Arrow: a plain list would be unpickled by a second set of Python workers, which stay alive on every executor.
    assignments_df = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments, _CLASS_ASSIGNMENT_SCHEMA)
    )
    training_df = examples.join(
        broadcast_if_small(assignments_df, len(assignments)), "lang"
    ).filter(col("rank") <= col("quota"))

    def fit(group: pa.RecordBatch) -> pa.RecordBatch:
        features = [
            (b.values.to_numpy(), v.values.to_numpy())
            for b, v in zip(group["buckets"], group["values"])
        ]
        weights = fit_svm(features, group["sign"].to_pylist(), cost)
        return pa.record_batch(
            {"contest": group["contest"][:1], "weights": [weights.tobytes()]}
        )

    classifiers = map_groups(
        training_df,
        ["contest"],
        ["lang", "rank", "variant"],
        fit,
        "contest long, weights binary",
    )
    weights = np.zeros((len(class_pairs), 1 << FEATURE_BITS), np.float32)
    for pair_id, weight_bytes in classifiers.collect():
        weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    return weights
