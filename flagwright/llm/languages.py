"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting with linear SVMs over hashed character n-grams. A classifier that only separates two
closely related languages can focus on the features that distinguish them, and the number of classifiers grows with
family size rather than quadratically with the total number of languages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.llm.batches import (
    MAX_BATCH_BYTES,
    TextBatch,
    make_text_udf,
    broadcast_model,
)
from flagwright.llm.frames import prepare_lookup, unused_column_name, with_struct_fields
from flagwright.operators.ordered import top_n_per_group
from flagwright.scaling import collect_bounded, with_pushdown_barrier
from flagwright.sources.tables import local_table
from flagwright.workspace import materialize

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages, grouped by family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

# Limits the size of the broadcast model. Each classifier takes 16 KiB.
MAX_CLASSIFIERS = 8192

_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Margin violation penalty (the SVM C parameter) and stopping criteria for coordinate descent.
_COST, _TOLERANCE, _MAX_SWEEPS = 10.0, 0.05, 100
# Maps the target training margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0

LanguageGroup = tuple[str, ...]
"""The languages in one class of a binary classifier: an entire family or a single language."""


@dataclass(frozen=True)
class LanguageModel:
    """Trained language families and SVM weights for each pair of classes. A positive margin favours the first class."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, texts: TextBatch) -> list[tuple[str, float]]:
        """Return the predicted language and confidence for each text."""
        return [self._predict(text) for text in texts.strings()]

    def _predict(self, text: str) -> tuple[str, float]:
        if not self.families or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_confidence = self._vote(self.families, features)
        (language,), language_confidence = self._vote(
            _singleton_groups(family), features
        )
        return language, round(family_confidence * language_confidence, 6)

    def _vote(
        self, candidates: Sequence[LanguageGroup], features: np.ndarray
    ) -> tuple[LanguageGroup, float]:
        """Return the top-voted candidate and a confidence based on its minimum margin, which also breaks ties."""
        votes = dict.fromkeys(candidates, 0)
        min_margins = dict.fromkeys(candidates, math.inf)
        for pair in combinations(candidates, 2):
            margin = float(self.machines[pair] @ features)
            for candidate, candidate_margin in zip(pair, (margin, -margin)):
                votes[candidate] += candidate_margin > 0
                min_margins[candidate] = min(min_margins[candidate], candidate_margin)
        winner = max(
            candidates, key=lambda candidate: (votes[candidate], min_margins[candidate])
        )
        return winner, (1 + math.tanh(_CONFIDENCE_SLOPE * min_margins[winner] / 2)) / 2


def fit_languages(
    labelled_docs: DataFrame,
    max_examples: int = 500,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, training each classifier in its own task.

    Each class of a classifier gets about `max_examples` distinct, untruncated texts, sampled by hash and split evenly
    across its languages. Rows with a null label or no letters are ignored, and duplicates count once. A label forms
    its own family if `families` lists neither the full label nor its prefix before `-` or `_`.
    """
    keyed_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER.pattern)
    )
    keyed_docs = keyed_docs.select("lang", "text", F.xxhash64("text").alias("lot"))
    sampled_keys = prepare_lookup(
        _lowest_sample_keys(
            materialize(keyed_docs.select("lang", "lot").distinct()), max_examples
        )
    )
    labels = collect_bounded(
        sampled_keys.filter(F.col("place") == 1).select("lang"), "languages"
    )
    family_groups = _group_by_family((label for (label,) in labels), families)
    candidate_sets = [family_groups, *map(_singleton_groups, family_groups)]
    if (
        sum(math.comb(len(candidates), 2) for candidates in candidate_sets)
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"These languages need over {MAX_CLASSIFIERS} machines; group more of them into families"
        )
    pairs = [
        pair for candidates in candidate_sets for pair in combinations(candidates, 2)
    ]

    assignments = [
        (classifier_id, lang, sign, math.ceil(max_examples / len(group)))
        for classifier_id, pair in enumerate(pairs)
        for group, sign in zip(pair, (1, -1))
        for lang in group
    ]
    assignments_df = local_table(
        labelled_docs.sparkSession,
        assignments,
        "machine int, lang string, sign int, quota int",
    )
    features_udf = make_text_udf(
        lambda texts: [_extract_features(text).tobytes() for text in texts.strings()],
        "binary",
    )
    examples = keyed_docs.join(sampled_keys, ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )
    weights_df = (
        examples.select("lang", "place", features_udf("text").alias("features"))
        .join(F.broadcast(assignments_df), "lang")
        .filter(F.col("place") <= F.col("quota"))
        .groupBy("machine")
        .applyInArrow(_train_classifier, "machine int, weights binary")
    )
    classifiers = {
        pairs[classifier_id]: np.frombuffer(weights, np.float32)
        for classifier_id, weights in weights_df.collect()
    }
    return LanguageModel(family_groups, classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, based only on the full text, and a `score` from 0 to 1 that increases with the winning margins.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model is empty. Exact ties are
    broken alphabetically by label. Duplicate rows get the same result, and empty input produces empty output.
    """
    return with_struct_fields(docs, _prediction(docs, model))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows where `identify_languages` detects a language scoring at least `min_score`, adding no columns.

    An empty model cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.families:
        return docs.filter(F.col("text").rlike(_LETTER.pattern))
    pred_col = unused_column_name(docs, "prediction")
    is_identified = (F.col(pred_col)["lang_pred"] != UNDETERMINED) & (
        F.col(pred_col)["score"] >= min_score
    )
    return (
        with_pushdown_barrier(docs, pred_col, _prediction(docs, model))
        .filter(is_identified)
        .drop(pred_col)
    )


def _lowest_sample_keys(sample_keys: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` lowest hash keys per language, with their rank in `place`.

    The hashes are uniformly distributed, so the cutoff can be estimated from each language's row count. Only keys below
    that cutoff, plus a wide safety margin, are sorted, which avoids sending an entire language to one task.
    """
    language_counts = prepare_lookup(
        sample_keys.groupBy("lang").agg(F.count("*").alias("size"))
    )
    expected_rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("size")
    candidates = (
        sample_keys.join(language_counts, "lang")
        .filter(expected_rank <= 2 * sample_size + 100)
        .drop("size")
    )
    return top_n_per_group(candidates, ["lang"], ["lot"], sample_size, "place")


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)
    return make_text_udf(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )("text")


def _group_by_family(
    labels: Iterable[str], families: Mapping[str, str]
) -> list[LanguageGroup]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    labels_by_family = defaultdict(list)
    for label in sorted(labels):
        code = regex.split("[-_]", label.lower())[0]
        labels_by_family[
            family_by_code.get(label) or family_by_code.get(code, code)
        ].append(label)
    return [tuple(labels) for labels in labels_by_family.values()]


def _singleton_groups(family: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in family]


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte n-grams. The vector has unit L2 norm."""
    data = b" %b " % b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for start in range(0, len(data), MAX_BATCH_BYTES):
        chunk = np.frombuffer(
            data[start : start + MAX_BATCH_BYTES + _MAX_NGRAM_LENGTH], np.uint8
        ).astype(np.uint32)
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + chunk[offset:]) * _HASH_MULTIPLIER
            counts += np.bincount(
                hashes[:MAX_BATCH_BYTES] >> (32 - _FEATURE_BITS), minlength=len(counts)
            )
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _train_classifier(examples: pa.Table) -> pa.Table:
    """Train a linear SVM by minimising the squared hinge loss with dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    signed_features = [
        np.frombuffer(features, np.float32) * np.float32(sign)
        for features, sign in zip(
            examples["features"].to_pylist(), examples["sign"].to_pylist()
        )
    ]
    weights = np.zeros_like(signed_features[0])
    duals = [0.0] * len(signed_features)
    ridge = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_SWEEPS):
        max_step = 0.0
        for i in rng.permutation(len(signed_features)).tolist():
            step = max(
                (1 - float(weights @ signed_features[i]) - ridge * duals[i])
                / (1 + ridge),
                -duals[i],
            )
            if step:
                duals[i] += step
                weights += step * signed_features[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )
