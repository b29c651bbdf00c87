"""Toxicity classification by multiple-instance learning: sentence scores are learned from document-level labels.

A sentence's score is a logistic function of its features (cues), which are words and word prefixes. A document is
non-toxic only if all its sentences are, so its score is their noisy-OR, with a small leak probability for toxicity that
no feature explains. Weights are non-negative and a sentence without features scores zero, so benign text can neither
dilute a toxic sentence nor accumulate into a toxic score.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.llm.batches import iter_text_chunks
from chronoloom.llm.expressions import text_or_empty
from chronoloom.llm.rows import with_struct_fields
from chronoloom.operators.joins import lookup_join
from chronoloom.scratch import materialize

_WORD_RE = re.compile(r"\w+")
_SENTENCE_RE = re.compile(r"[^.!?。！？\s][^.!?。！？\n]*[.!?。！？]*")
_STEM_LENGTHS = (4, 5, 6, 7)
_BIAS = -2.0
_LEAST_LEAK, _MOST_LEAK = 1e-4, 0.25
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "sentences": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
        ),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training samples at most `max_examples` distinct texts and `max_bytes` per class, selected by hash, and reweights
    them to represent the full class. A feature must occur in at least `min_texts` toxic texts and is counted at most
    `max_uses` times per text. Of the features with a log-likelihood ratio of at least `min_evidence` nats, the top
    `max_cues` get a weight. Each weight has a zero-mean normal prior with a standard deviation of `prior_scale` times
    that ratio.
    """

    max_examples: int = 20_000
    max_bytes: int = 32 << 20
    max_cues: int = 20_000
    min_texts: int = 2
    max_uses: int = 6
    min_evidence: float = 7.0
    prior_scale: float = 0.2
    steps: int = 120


@dataclass(frozen=True)
class ToxicityModel:
    """Feature `weights`, where `stem*` matches any word with that prefix. A text with no features scores `leak`."""

    weights: Mapping[str, float]
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a sentence-level model on documents labelled 1 (toxic) or 0 in `labels`. Text is the only model input.

    Other labels and null ids are ignored. Duplicate texts count as one example, which is toxic if any of its labels
    is 1. If either class has no examples, no features can be selected and the model classifies nothing as toxic.
    """
    valid_labels = (
        labels.select(id_col, F.col(label_col).try_cast("int"))
        .toDF("id", "toxic")
        .where("toxic IN (0, 1)")
    )
    text = F.make_valid_utf8(text_or_empty(text_col))
    texts = docs.select(id_col, F.xxhash64(text), F.octet_length(text), text).toDF(
        "id", "digest", "n_bytes", "text"
    )
    examples = materialize(
        lookup_join(
            texts.drop("text"),
            valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic")),
            ["id"],
            "inner",
        )
        .groupBy("digest", "n_bytes")
        .agg(F.min("id").alias("id"), F.max("toxic").alias("toxic"))
    )
    n_labelled = Counter(dict(examples.groupBy("toxic").count().collect()))
    class_samples = [
        _sample_examples(examples.where(F.col("toxic") == label), training)
        for label in (0, 1)
    ]
    if not all(map(len, class_samples)):
        return ToxicityModel({}, _LEAST_LEAK)

    sample_keys = F.broadcast(
        docs.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    )
    sample = materialize(
        texts.join(sample_keys, ["id", "digest", "n_bytes"])
        .select("digest", "toxic", "text")
        .distinct()
    )
    n_sampled = np.array([len(table) for table in class_samples])
    class_weights = np.array([n_labelled[0], n_labelled[1]]) / n_sampled
    class_weights /= class_weights.min()
    n_bytes = np.array(
        [max(table["n_bytes"].to_numpy().sum(), 1) for table in class_samples]
    )
    features = _select_features(
        sample, n_bytes / n_bytes.sum(), class_weights, training
    )
    prior_stds = training.prior_scale * np.array(list(features.values()))
    weights, leak = _maximise_posterior(
        _collect_feature_matrix(sample, list(features)),
        prior_stds,
        class_weights,
        training.steps,
    )
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(features, weights.tolist())
            if weight > 0
        },
        leak,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if `score >= threshold`, else 0) and `offending_sentences` without a shuffle.

    `offending_sentences` lists the sentences that reach the threshold individually or, for a toxic text with no such
    sentence, the highest-scoring one (the first on ties). Each has a `start` and `end` (code points, end exclusive)
    and a `score`.

    Null and empty texts score `model.leak`. Long texts are never truncated. Duplicate rows get identical results, and
    empty input returns an empty result.
    """

    @F.arrow_udf(
        "score double, sentences array<struct<start: long, end: long, score: double>>"
    )
    def score_toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefixes = {feature[: _STEM_LENGTHS[0]] for feature in model.weights}

        @lru_cache(maxsize=1 << 18)
        def get_word_weight(word: str) -> float:
            if word[: _STEM_LENGTHS[0]] not in prefixes:
                return 0.0
            return sum(
                model.weights.get(feature, 0.0)
                for feature in _extract_word_features(word)
            )

        for texts in iter_text_chunks(batches):
            yield pa.array(
                [
                    _score_text(text, get_word_weight, model.leak, threshold)
                    for text in texts
                ],
                _PREDICTION_TYPE,
            )

    def build_output_columns(prediction: Column) -> dict[str, Column]:
        predicted = (prediction.score >= threshold).cast("int")
        return {
            "score": prediction.score,
            "predicted": predicted,
            "offending_sentences": prediction.sentences,
        }

    return with_struct_fields(
        docs,
        score_toxicity_udf(F.make_valid_utf8(text_or_empty(text_col))),
        build_output_columns,
    )


def _extract_words(text: str) -> set[str]:
    return set(_WORD_RE.findall(text.lower()))


def _extract_word_features(word: str) -> list[str]:
    return [
        word,
        *[word[:length] + "*" for length in _STEM_LENGTHS if length <= len(word)],
    ]


def _hazard(weight_sum: np.ndarray | float) -> np.ndarray:
    """Return a sentence's hazard, -log(1 - score). Summing hazards is equivalent to combining scores by noisy-OR."""
    return np.logaddexp(0, _BIAS + weight_sum) - np.logaddexp(0, _BIAS)


def _score_text(
    text: str, get_word_weight: Callable[[str], float], leak: float, threshold: float
) -> tuple[float, list[tuple]]:
    scored_sentences = [
        (*sentence.span(), -math.expm1(-_hazard(weight_sum)))
        for sentence in _SENTENCE_RE.finditer(text)
        if (weight_sum := math.fsum(map(get_word_weight, _extract_words(sentence[0]))))
    ]
    score = 1 - (1 - leak) * math.prod(
        1 - sentence_score for _, _, sentence_score in scored_sentences
    )
    offending = [sentence for sentence in scored_sentences if sentence[2] >= threshold]
    if scored_sentences and not offending and score >= threshold:
        offending = [max(scored_sentences, key=lambda sentence: sentence[2])]
    return score, offending


def _sample_examples(examples: DataFrame, training: TrainingConfig) -> pa.Table:
    """Sample one class's examples within the configured limits. The result does not include the texts."""
    eligible = examples.where(F.col("n_bytes") <= training.max_bytes)
    candidates = (
        eligible.orderBy("digest", "n_bytes").limit(training.max_examples).toArrow()
    )
    return candidates.filter(
        np.cumsum(candidates["n_bytes"].to_numpy()) <= training.max_bytes
    )


def _count_features(texts: list[str], max_uses: int) -> pa.RecordBatch:
    """Return each feature's document frequency (`n_texts`) and total count (`n_uses`), capped at `max_uses` per text."""
    doc_freqs, repeat_counts = Counter(), Counter()
    for text in texts:
        term_freqs = Counter(
            chain.from_iterable(
                map(_extract_word_features, _WORD_RE.findall(text.lower()))
            )
        )
        doc_freqs.update(term_freqs.keys())
        repeat_counts.update(
            {
                feature: min(count, max_uses) - 1
                for feature, count in term_freqs.items()
                if count > 1
            }
        )
    n_texts = np.fromiter(doc_freqs.values(), np.int64)
    n_uses = n_texts + np.fromiter(
        (repeat_counts.get(feature, 0) for feature in doc_freqs), np.int64
    )
    return pa.record_batch(
        {
            "cue": pa.array(list(doc_freqs), pa.string()),
            "n_texts": n_texts,
            "n_uses": n_uses,
        }
    )


def _select_features(
    sample: DataFrame,
    byte_fractions: np.ndarray,
    class_weights: np.ndarray,
    training: TrainingConfig,
) -> dict[str, float]:
    """Return the features that occur mostly in toxic texts, each with its log-likelihood ratio against chance.

    Uses term frequency rather than document frequency, because toxic texts repeat words that a long non-toxic text
    may contain once by chance.
    """

    def count_features_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_chunks(
                    [batch["text"].filter(batch["toxic"].to_numpy() == label)]
                ):
                    feature_counts = _count_features(texts, training.max_uses)
                    yield feature_counts.append_column(
                        "toxic", pa.repeat(label, len(feature_counts))
                    )

    counts = n_clean, n_toxic = F.sum(F.col("n_uses") * (1 - F.col("toxic"))), F.sum(
        F.col("n_uses") * F.col("toxic")
    )
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count / (n_clean + n_toxic) / float(expected))
        ).otherwise(0.0)
        for count, expected in zip(counts, byte_fractions)
    )
    is_predictive = (
        (n_toxic * float(class_weights[1]) > n_clean * float(class_weights[0]))
        & (n_toxic * float(byte_fractions[0]) > n_clean * float(byte_fractions[1]))
        & (F.sum(F.col("n_texts") * F.col("toxic")) >= training.min_texts)
    )
    top_features = (
        sample.mapInArrow(
            count_features_by_label, "cue string, n_texts long, n_uses long, toxic long"
        )
        .groupBy("cue")
        .agg(F.when(is_predictive, log_likelihood_ratio).alias("evidence"))
        .where(F.col("evidence") >= training.min_evidence)
        .orderBy(F.desc("evidence"), "cue")
        .limit(training.max_cues)
    )
    return dict(top_features.collect())


@dataclass(frozen=True)
class _SparseFeatureMatrix:
    """The training sample as a sentence-by-feature matrix in COO format, with each sentence mapped to its document."""

    toxic: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_entry: np.ndarray
    cue_of_entry: np.ndarray


def _collect_feature_matrix(
    sample: DataFrame, features: list[str]
) -> _SparseFeatureMatrix:
    feature_to_id = {feature: index for index, feature in enumerate(features)}

    @F.arrow_udf("array<array<int>>")
    def featurize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1 << 18)
        def get_feature_ids(word: str) -> tuple[int, ...]:
            return tuple(
                feature_to_id[feature]
                for feature in _extract_word_features(word)
                if feature in feature_to_id
            )

        def featurize(text: str) -> list[list[int]]:
            sentences = (
                _extract_words(sentence) for sentence in _SENTENCE_RE.findall(text)
            )
            return [
                ids
                for words in sentences
                if (ids := sorted(i for word in words for i in get_feature_ids(word)))
            ]

        for texts in iter_text_chunks(batches):
            yield pa.array(map(featurize, texts), pa.list_(pa.list_(pa.int32())))

    table = (
        sample.select("digest", "toxic", featurize_udf("text").alias("bag"))
        .toArrow()
        .sort_by("digest")
    )
    bags = table["bag"].combine_chunks()
    sentences = bags.flatten()
    arrays = (
        table["toxic"],
        bags.value_parent_indices(),
        sentences.value_parent_indices(),
        sentences.flatten(),
    )
    return _SparseFeatureMatrix(*(array.to_numpy() for array in arrays))


def _maximise_posterior(
    matrix: _SparseFeatureMatrix,
    prior_stds: np.ndarray,
    class_weights: np.ndarray,
    n_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak probability to the document labels using Rprop (Riedmiller and Braun, 1993)."""
    sample_weights = class_weights[matrix.toxic]
    is_toxic = matrix.toxic == 1
    n_features = len(prior_stds)
    weights = np.zeros(n_features)
    step_sizes = np.full(n_features, 0.1)
    prev_signs = np.zeros(n_features)
    leak = _MOST_LEAK
    for _ in range(n_steps):
        weight_sums = np.bincount(
            matrix.sentence_of_entry, weights[matrix.cue_of_entry]
        )
        hazards = np.bincount(
            matrix.document_of_sentence, _hazard(weight_sums), len(is_toxic)
        ) - math.log1p(-leak)
        weighted_inv_probs = sample_weights * is_toxic / -np.expm1(-hazards)
        sentence_grads = (weighted_inv_probs - sample_weights)[
            matrix.document_of_sentence
        ] / (1 + np.exp(-_BIAS - weight_sums))
        feature_grads = np.bincount(
            matrix.cue_of_entry, sentence_grads[matrix.sentence_of_entry], n_features
        )
        signs = np.sign(feature_grads - weights / prior_stds**2)
        step_sizes = np.clip(
            step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 1e-3, 0.5
        )
        weights = np.maximum(weights + signs * step_sizes, 0)
        prev_signs = signs
        leak = float(
            np.clip(
                leak * weighted_inv_probs.sum() / sample_weights.sum(),
                _LEAST_LEAK,
                _MOST_LEAK,
            )
        )
    return weights, leak
