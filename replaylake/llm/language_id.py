"""Hierarchical language identification: predict the family first, then the language within that family.

Both stages use one-vs-one voting among linear support vector machines (SVMs). Each pair of closely related languages
therefore has a classifier trained only on those two, which can focus on the features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from replaylake.llm.arrays import flatten_lists, to_list_array
from replaylake.llm.documents import with_struct_fields
from replaylake.llm.texts import Texts, slices_by_size
from replaylake.operators.ordering import top_per_group
from replaylake.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 200

# Branches of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
OTHER_FAMILY = "other"

_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 4
_MAX_EPOCHS = 50
_TOLERANCE = 0.01

LanguageGroup = tuple[str, ...]
PairwiseClassifiers = Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, and SVM weights for each class pair. Positive scores favour the first class."""

    families: Mapping[str, LanguageGroup]
    machines: PairwiseClassifiers


def train_language_model(
    docs: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_class: int = 1000,
    cost: float = 10.0,
) -> LanguageModel:
    """Train a model on `text` and `lang`. Rows with a null label or no letters are ignored, and duplicates count once.

    Each classifier is fitted in its own task, on up to about `examples_per_class` full texts per class. Examples are
    sampled by hashing each language's texts into that many strata and taking the lowest hash in each. `cost` is the
    SVM penalty for margin violations. Languages not listed in `families` are grouped into one extra family. To bound
    the model size, more than `MAX_LANGUAGES` languages raise a `ValueError`.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        _make_valid_utf8("lang"), _make_valid_utf8("text")
    )
    labelled = labelled.withColumn("text_hash", xxhash64("text"))
    strata = labelled.groupBy(
        "lang", pmod("text_hash", lit(examples_per_class)).alias("stratum")
    )
    hashes = strata.agg(F.min("text_hash").alias("text_hash")).drop("stratum")
    sampled_hashes = materialize(
        top_per_group(hashes, ["lang"], ["text_hash"], examples_per_class)
    )
    languages = sorted(
        row.lang
        for row in sampled_hashes.filter(col("place") == 1).take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")

    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family = defaultdict(tuple)
    for language in languages:
        languages_by_family[family_by_language.get(language, OTHER_FAMILY)] += (
            language,
        )
    pairs = [*combinations(languages_by_family.values(), 2)]
    pairs += [
        pair
        for members in languages_by_family.values()
        for pair in combinations(_to_singleton_groups(members), 2)
    ]

    examples = labelled.join(
        broadcast(sampled_hashes), ["lang", "text_hash"]
    ).dropDuplicates(["lang", "text_hash"])
    return LanguageModel(
        dict(languages_by_family),
        (
            _fit_pairwise_classifiers(examples, pairs, examples_per_class, cost)
            if pairs
            else {}
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `family_pred`, `lang_pred` and a confidence `score` from 0 to 1, based only on each row's full `text`.

    The score increases with the minimum margins of the predicted family and language. Ties are broken by the larger
    total margin, then by the first language code. Texts that are null or have no letters get `und`, a null family and
    a score of 0, as do all texts if the model is empty. Duplicate rows get identical predictions, and empty input
    produces empty output. Invalid UTF-8 bytes are read as U+FFFD. Existing columns are preserved, except that the
    three output columns are overwritten.
    """
    families = model.families
    classifiers = docs.sparkSession.sparkContext.broadcast(dict(model.machines))

    @arrow_udf("family_pred string, lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        chunks = slices_by_size(column, row_bytes=1024)
        return pa.concat_arrays(
            [_predict(column[chunk], families, classifiers.value) for chunk in chunks]
        )

    return with_struct_fields(
        docs, predict(when(_has_letter(), _make_valid_utf8("text")))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _make_valid_utf8(name: str) -> Column:
    return make_valid_utf8(name).alias(name)


def _to_singleton_groups(languages: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in languages]


def _extract_features(column: pa.Array) -> np.ndarray:
    """Return a unit vector per lowercased text: the square roots of its hashed byte n-gram relative frequencies."""
    texts = Texts(
        pc.binary_join_element_wise(
            " " * (_LONGEST_NGRAM - 1), pc.utf8_lower(column.fill_null("")), ""
        )
    )
    is_letter = (texts.data >= 0x80) | (
        (texts.data >= ord("a")) & (texts.data <= ord("z"))
    )
    letters = (texts.data * is_letter).astype(np.uint32)
    row_offsets = np.repeat(np.arange(len(texts)) * _N_FEATURES, np.diff(texts.offsets))
    counts = np.zeros(len(texts) * _N_FEATURES, np.float32)
    ngrams = letters.copy()
    for lag in range(1, _LONGEST_NGRAM):
        ngrams[lag:] |= letters[:-lag] << (8 * lag)
        buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
        # N-grams ending in a text's leading padding can overlap the previous text, so send them to bucket 0.
        buckets[texts.offsets[:-1, None] + np.arange(_LONGEST_NGRAM - 1)] = 0
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), _N_FEATURES)
    # Discard bucket 0. It also collects n-grams without letters, which carry no language signal.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_pairwise_classifiers(
    examples: DataFrame,
    pairs: list[tuple[LanguageGroup, LanguageGroup]],
    examples_per_class: int,
    cost: float,
) -> PairwiseClassifiers:
    @arrow_udf("array<float>")
    def vectorize(column: pa.Array) -> pa.Array:
        vectors = np.concatenate(
            [
                _extract_features(column[chunk])
                for chunk in slices_by_size(column, row_bytes=1024)
            ]
        )
        return to_list_array(vectors.ravel(), np.full(len(column), _N_FEATURES))

    def fit(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            group, [("text_hash", "ascending"), ("sign", "ascending")]
        ).to_numpy()
        vectors = flatten_lists(group["features"])[0].reshape(-1, _N_FEATURES)
        weights = _fit_svm(vectors[order], group["sign"].to_numpy()[order], cost)
        return pa.table(
            {
                "pair": group["pair"][:1],
                "weights": to_list_array(weights, np.array([_N_FEATURES])),
            }
        )

    assignments = [
        (language, pair_idx, label, -(-examples_per_class // len(class_languages)))
        for pair_idx, pair in enumerate(pairs)
        for class_languages, label in zip(pair, (1, -1))
        for language in class_languages
    ]
    assignments = examples.sparkSession.createDataFrame(
        pa.table(list(zip(*assignments)), ["lang", "pair", "sign", "quota"])
    )
    fitted = (
        examples.select(
            "lang", "place", "text_hash", vectorize("text").alias("features")
        )
        .join(broadcast(assignments), "lang")
        .filter(col("place") <= col("quota"))
        .groupBy("pair")
        .applyInArrow(fit, "pair long, weights array<float>")
        .toArrow()
    )
    weights = flatten_lists(fitted["weights"])[0].reshape(-1, _N_FEATURES)
    return {
        pairs[pair_idx]: row
        for pair_idx, row in zip(fitted["pair"].to_pylist(), weights)
    }


def _fit_svm(vectors: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(vectors.shape[1], np.float32)
    duals = [0.0] * len(labels)
    labels = labels.tolist()
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            margin = labels[i] * float(vectors[i] @ weights)
            if step := min(max(1 - margin, -duals[i]), cost - duals[i]):
                duals[i] += step
                weights += step * labels[i] * vectors[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _vote_one_vs_one(
    vectors: np.ndarray,
    classes: Sequence[LanguageGroup],
    classifiers: PairwiseClassifiers,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's top-voted class index and a confidence based on that class's minimum margin."""
    votes, total_margins = np.zeros((2, len(classes), len(vectors)))
    min_margins = np.full_like(votes, np.inf)
    for i, j in combinations(range(len(classes)), 2):
        margins = (vectors * classifiers[classes[i], classes[j]]).sum(axis=1)
        for class_idx, margin in ((i, margins), (j, -margins)):
            votes[class_idx] += margin > 0
            total_margins[class_idx] += margin
            min_margins[class_idx] = np.minimum(min_margins[class_idx], margin)
    predictions = np.where(votes == votes.max(axis=0), total_margins, -np.inf).argmax(
        axis=0
    )
    return (
        predictions,
        (1 + np.tanh(2 * min_margins[predictions, np.arange(len(vectors))])) / 2,
    )


def _predict(
    column: pa.Array,
    families: Mapping[str, LanguageGroup],
    classifiers: PairwiseClassifiers,
) -> pa.StructArray:
    family_pred = np.full(len(column), None)
    lang_pred = np.full(len(column), UNDETERMINED, object)
    scores = np.zeros(len(column))
    if families:
        vectors = _extract_features(column)
        has_letter = column.is_valid().to_numpy(zero_copy_only=False)
        family_indices, family_confidence = _vote_one_vs_one(
            vectors, list(families.values()), classifiers
        )
        for family_idx, (family, members) in enumerate(families.items()):
            rows = np.flatnonzero((family_indices == family_idx) & has_letter)
            lang_indices, lang_confidence = _vote_one_vs_one(
                vectors[rows], _to_singleton_groups(members), classifiers
            )
            family_pred[rows], lang_pred[rows] = (
                family,
                np.array(members, object)[lang_indices],
            )
            scores[rows] = family_confidence[rows] * lang_confidence
    columns = [
        pa.array(family_pred, pa.string()),
        pa.array(lang_pred, pa.string()),
        pa.array(scores),
    ]
    return pa.StructArray.from_arrays(columns, ["family_pred", "lang_pred", "score"])
