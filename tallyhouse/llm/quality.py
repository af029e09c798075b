"""Document quality classifier: a linear SVM on Naive Bayes features (NBSVM).

Follows Wang and Manning, "Baselines and Bigrams" (2012), and is trained with the dual coordinate
descent of Hsieh et al. (2008). Each text is represented as a set of hashed n-grams: word unigrams
and bigrams, plus *word shape* n-grams up to length three. Shape features let patterns in
capitalization, symbols and repetition generalize to words and languages unseen in training.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    hash_pairs,
    mix64,
    run_offsets,
)
from tallyhouse.llm.documents import deterministic_rand, select_texts
from tallyhouse.llm.tasks import Columns, map_shards, map_slices
from tallyhouse.sources.scratch import materialize_with_metrics, scratch_scope

_HASH_BITS = 19
# Words and shapes use separate halves of the feature space, so rare words never collide with shapes.
NUM_FEATURES = 2 << _HASH_BITS
_CALIBRATION_FOLDS = 3
_MAX_PASSES = 30
_TOLERANCE = 0.05
_SLICE_BYTES = 256 << 10
_MODEL_SCHEMA = (
    "ratios binary, weights binary, bias double, slope double, intercept double"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and hyperparameters for training the classifier.

    At most `max_examples` labelled documents are sampled by id hash, then downsampled further if
    their total n-gram count exceeds `max_ngrams`. `smoothing` is added to each n-gram's counts,
    `min_examples` is the minimum document frequency of an n-gram, and `cost` is the SVM's C
    parameter, which trades off hinge loss against regularization.
    """

    max_examples: int = 5_000
    max_ngrams: int = 10_000_000
    smoothing: float = 1.0
    min_examples: int = 2
    cost: float = 10.0


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count `ratios` and `weights`, with a linear margin-to-log-odds calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, ngrams: pa.ListArray) -> np.ndarray:
        """Return each text's signed margin from the separating hyperplane."""
        rows, features, values = _normalize_features(ngrams, self.ratios)
        return (
            np.bincount(rows, values * self.weights[features], len(ngrams)) + self.bias
        )

    def scores(self, ngrams: pa.ListArray) -> np.ndarray:
        """Return each text's predicted probability of label 1."""
        return _sigmoid(self.slope * self.margins(ngrams) + self.intercept)


@scratch_scope()
def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train a binary classifier on `labels(doc_id, label)`, using only text features.

    Labels other than 0 and 1, including null, are ignored. Conflicting labels for a document
    resolve to the minimum. With no training examples every text scores 0.5; with a single class,
    every text scores the smoothed class prior.
    """
    sample = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_examples)
    )
    examples, metrics = materialize_with_metrics(
        map_slices(
            select_texts(docs).join(F.broadcast(sample), "doc_id"),
            _featurize_examples,
            "doc_id long, label int, ngrams array<int>",
            _SLICE_BYTES,
        ),
        ngrams=F.sum(F.size("ngrams")),
    )
    fraction = settings.max_ngrams / (metrics["ngrams"] or 1)
    # The sample size is bounded, so train in one task and collect only the model to the driver.
    sample = examples.filter(deterministic_rand("doc_id") < fraction).withColumn(
        "sample", F.lit(0)
    )
    model_df = map_shards(
        "sample", partial(_fit_sample, settings=settings), _MODEL_SCHEMA, sample
    )
    for ratios, weights, *params in model_df.collect():
        return QualityModel(
            *(np.frombuffer(buf, np.float32) for buf in (ratios, weights)), *params
        )
    return QualityModel(*np.zeros((2, NUM_FEATURES), np.float32), bias=0.0)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the predicted probability of label 1.

    A null or empty text has no n-grams, so it is scored on the model's bias alone. Identical texts
    get identical scores, including in duplicate rows and rows with a null id.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_slices(
        select_texts(docs),
        lambda batch: [
            batch["doc_id"],
            model_bc.value.scores(extract_ngram_features(batch["text"])),
        ],
        "doc_id long, score double",
        _SLICE_BYTES,
    )


def extract_ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-gram features of each text, without truncating it."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    word_rows = words.text_of_words()
    keys = []
    for namespace, (tokens, max_n) in enumerate(
        [(hashes, 2), (_word_shape_features(words, hashes, word_rows), 3)]
    ):
        ngrams = tokens
        for offset in range(max_n):
            if offset:
                ngrams = hash_pairs(ngrams[:-1], tokens[offset:])
            features = (ngrams >> (64 - _HASH_BITS)).view(np.int64) + (
                namespace << _HASH_BITS
            )
            in_same_text = word_rows[: len(ngrams)] == word_rows[offset:]
            keys.append((word_rows[offset:] * NUM_FEATURES + features)[in_same_text])
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * NUM_FEATURES)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), keys & (NUM_FEATURES - 1))


def fit(
    ngrams: pa.ListArray, is_positive: np.ndarray, settings: TrainingSettings
) -> QualityModel:
    """Fit the SVM on all examples and calibrate it on out-of-fold margins."""
    folds = np.arange(len(is_positive)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(is_positive))
    if 0 < is_positive.sum() < len(is_positive):
        for fold in range(_CALIBRATION_FOLDS):
            held_out = folds == fold
            svm = _fit_linear_model(
                ngrams.filter(~held_out), is_positive[~held_out], settings
            )
            margins[held_out] = svm.margins(ngrams.filter(held_out))
    svm = _fit_linear_model(ngrams, is_positive, settings)
    return QualityModel(
        svm.ratios, svm.weights, svm.bias, *_calibrate(margins, is_positive)
    )


def _fit_sample(examples: pa.Table, settings: TrainingSettings) -> Columns:
    examples = examples.take(np.unique(examples["doc_id"], return_index=True)[1])
    model = fit(
        examples["ngrams"].combine_chunks(), examples["label"].to_numpy() == 1, settings
    )
    params = model.bias, model.slope, model.intercept
    return [
        [value] for value in (model.ratios.tobytes(), model.weights.tobytes(), *params)
    ]


def _featurize_examples(batch: pa.RecordBatch) -> Columns:
    return [batch["doc_id"], batch["label"], extract_ngram_features(batch["text"])]


def _word_shape_features(
    words: TokenizedTexts, hashes: np.ndarray, word_rows: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last byte classes, and whether it repeats the previous word."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for low, high in (b"09", b"AZ", b"az"):
        byte_classes[low : high + 1] = low
    byte_classes[0x80:] = ord("a")
    is_repeat = np.zeros(len(hashes), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    first = byte_classes[words.data[words.starts]]
    last = byte_classes[words.data[words.ends - 1]]
    return mix64(first << 9 | last << 1 | is_repeat)


def _normalize_features(
    ngrams: pa.ListArray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, feature, value) arrays for known n-grams, L2-normalized per text."""
    rows = np.repeat(np.arange(len(ngrams)), ngrams.value_lengths().to_numpy())
    features = ngrams.flatten().to_numpy()
    values = ratios[features]
    nonzero = np.flatnonzero(values)
    rows = rows[nonzero]
    features = features[nonzero]
    values = values[nonzero]
    return rows, features, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _log_count_ratios(
    ngrams: pa.ListArray, is_positive: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Compute each n-gram's smoothed log-count ratio between the positive and negative class."""
    ratios = np.zeros(NUM_FEATURES)
    doc_freq = np.zeros(NUM_FEATURES)
    for sign, in_class in ((1, is_positive), (-1, ~is_positive)):
        counts = np.bincount(
            ngrams.filter(in_class).flatten().to_numpy(), minlength=NUM_FEATURES
        )
        class_prior = (in_class.sum() + 1) / (len(in_class) + 2)
        ratios += sign * np.log(counts / class_prior + 2 * settings.smoothing)
        doc_freq += counts
    return np.where(doc_freq >= settings.min_examples, ratios, 0).astype(np.float32)


def _fit_linear_model(
    ngrams: pa.ListArray, is_positive: np.ndarray, settings: TrainingSettings
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent, updating only unconverged duals in each pass."""
    ratios = _log_count_ratios(ngrams, is_positive, settings)
    rows, features, values = _normalize_features(ngrams, ratios)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(is_positive)))
    signs = np.where(is_positive, 1.0, -1.0)
    alphas = np.zeros(len(is_positive))
    weights = np.zeros(NUM_FEATURES)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        gradients = (
            signs * (np.bincount(rows, values * weights[features], len(signs)) + bias)
            - 1
        )
        projected_steps = np.clip(alphas - gradients, 0, settings.cost) - alphas
        active_set = np.flatnonzero(np.abs(projected_steps) > _TOLERANCE)
        if not len(active_set):
            break
        for i in rng.permutation(active_set):
            row_slice = slice(offsets[i], offsets[i + 1])
            indices = features[row_slice]
            row = values[row_slice]
            gradient = signs[i] * (row @ weights[indices] + bias) - 1
            new_alpha = min(
                max(alphas[i] - gradient / (row @ row + 1), 0), settings.cost
            )
            if step := (new_alpha - alphas[i]) * signs[i]:
                weights[indices] += step * row
                bias += step
                alphas[i] = new_alpha
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, using a fixed upper bound on the Hessian."""
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    targets = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    coefs = np.zeros(2)
    update_matrix = np.linalg.pinv(inputs.T @ inputs / 4) @ inputs.T
    for _ in range(1000):
        coefs += update_matrix @ (targets - _sigmoid(inputs @ coefs))
    return float(coefs[0]), float(coefs[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
