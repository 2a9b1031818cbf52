"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by its
log-count ratio between good and bad documents, and a linear hinge-loss model is fitted to the scaled vectors by dual
coordinate descent (Hsieh et al., 2008). Platt scaling (Platt, 1999), fitted on cross-validated margins,
converts margins to probabilities.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcast.functions.numbers import ColumnOrName
from termcast.llm.batches import run_start_mask, map_slices
from termcast.llm.columns import utf8_bytes
from termcast.llm.words import Words, mix64
from termcast.sources.scratch import materialize, scratch_scope

FEATURE_BITS = 19
N_FEATURES = 2**FEATURE_BITS
WORD_NGRAMS, SHAPE_NGRAMS = 2, 3

# Shape n-grams use the upper half of the feature space to avoid collisions with the far more numerous word n-grams.
_FIRST_SHAPE_FEATURE = N_FEATURES // 2

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_FEATURES = 6_000_000
MAX_BROADCAST_LABELS = 1_000_000

CALIBRATION_FOLDS = 5
MAX_EPOCHS = 200
GRADIENT_TOLERANCE = 0.05

# Word shapes collapse runs of uppercase letters to A, digits to 0 and other letters to a. Punctuation is preserved.
_BYTE_TO_SHAPE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_IS_SHAPE_CLASS = np.isin(np.arange(256), list(b"A0a"))


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier with log odds `weights @ x + bias`, where x is the ratio-scaled, L2-normalized feature vector."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table with one row per feature, so that other runs can score with it."""
        feature_table = pa.table(
            {
                "feature": np.arange(N_FEATURES),
                "ratio": self.ratios,
                "weight": self.weights,
            }
        )
        spark.createDataFrame(feature_table).withColumn(
            "bias", F.lit(float(self.bias))
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        model_df = spark.read.parquet(path)
        if model_df.count() != N_FEATURES:
            raise ValueError(
                f"{path} does not hold a quality model of {N_FEATURES} features"
            )
        feature_table = model_df.toArrow().sort_by("feature")
        return cls(
            feature_table["ratio"].to_numpy(),
            feature_table["weight"].to_numpy(),
            feature_table["bias"][0].as_py(),
        )

    def with_score(self, docs: DataFrame, text: ColumnOrName = "text") -> DataFrame:
        """Add or replace `score`, the probability that the full text is good. Requires no shuffle."""
        return docs.withColumn("score", self._score(docs, text))

    def keep_good(
        self, docs: DataFrame, threshold: float, text: ColumnOrName = "text"
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving the schema unchanged."""
        return docs.filter(self._score(docs, text) >= threshold)

    def _score(self, docs: DataFrame, text: ColumnOrName) -> Column:
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            (self.ratios, self.weights, self.bias)
        )

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    _sigmoid(
                        _compute_margins(
                            _split_list_array(_extract_features(texts)),
                            *broadcast_params.value,
                        )
                    )
                )

        return map_slices(utf8_bytes(text), score_batches, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    max_example_features: int = MAX_EXAMPLE_FEATURES,
) -> QualityModel:
    """Train a classifier on the documents labelled 1 (good) or 0 (bad) in `labels` (`doc_id`, `quality`).

    The log-count ratios use all labelled documents. The hinge-loss model is fitted on a bounded, deterministic
    hash-based sample. Null ids, other label values and ids with conflicting labels are excluded. Duplicate labels
    count once; duplicate documents count each time in the ratios and once in the sample. Null and blank texts
    have no features, so their score depends only on the bias. If either class has no examples, every text gets
    the smoothed fraction of good examples, or 0.5 if there are no examples at all.

    Args:
        cost: the SVM's C parameter, which weights the hinge loss against the L2 penalty.
        max_examples: maximum number of documents in the sample.
        max_example_features: maximum total number of features in the sample, at four bytes each.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(_build_examples(docs, labels))
        counts = _count_features_by_class(examples)
        sample = _bounded_sample(
            examples, counts.sum(), max_examples, max_example_features
        )

    is_positive = sample["good"].to_numpy()
    feature_rows = [
        row for chunk in sample["features"].chunks for row in _split_list_array(chunk)
    ]
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            np.zeros(N_FEATURES),
            np.zeros(N_FEATURES),
            np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1)),
        )
    ratios = _log_count_ratios(counts)
    weights, bias = dual_coordinate_descent(feature_rows, is_positive, ratios, cost)
    slope, intercept = _fit_platt_scaling(
        _out_of_fold_margins(feature_rows, is_positive, counts, cost), is_positive
    )
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def _build_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Extract features for each labelled document. Small label tables are broadcast to avoid shuffling the text."""
    labels_by_doc = labels.filter(F.col("quality").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    label_means = labels_by_doc.agg(
        F.avg(F.col("quality").cast("double")).alias("share")
    )
    consistent_labels = materialize(
        label_means.filter("share IN (0, 1)").selectExpr("doc_id", "share = 1 AS good")
    )
    if consistent_labels.count() <= MAX_BROADCAST_LABELS:
        consistent_labels = F.broadcast(consistent_labels)
    features = map_slices(
        utf8_bytes(), lambda batches: map(_extract_features, batches), "array<int>"
    )
    return (
        docs.select("doc_id", "text")
        .join(consistent_labels, "doc_id")
        .select("doc_id", "good", features.alias("features"))
    )


def _count_features_by_class(examples: DataFrame) -> np.ndarray:
    """Return each feature's document frequency by class: row 0 for bad documents, row 1 for good ones."""
    occurrences = examples.select("good", F.explode("features").alias("feature"))
    frequencies = (
        occurrences.groupBy("feature")
        .agg(F.count_if(~F.col("good")), F.count_if("good"))
        .toArrow()
    )
    feature_ids, *class_counts = (column.to_numpy() for column in frequencies.columns)
    counts = np.zeros((2, N_FEATURES))
    counts[:, feature_ids] = class_counts
    return counts


def _bounded_sample(
    examples: DataFrame, n_features: float, max_examples: int, max_features: int
) -> pa.Table:
    """Collect the distinct examples with the lowest hashes, prefiltering to roughly the size the limits allow."""
    fraction = min(
        max_examples / (examples.count() or 1), max_features / float(n_features or 1)
    )
    sample_hash = F.xxhash64("doc_id", "features")
    candidates = (
        examples.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(sample_hash)
        .limit(max_examples)
    )
    cumulative_df = candidates.withColumn(
        "running", F.sum(F.size("features")).over(Window.orderBy(sample_hash))
    )
    return (
        cumulative_df.filter(F.col("running") <= max_features)
        .select("good", "features")
        .toArrow()
    )


def _extract_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct feature indices. A word that repeats the previous one gets a different shape hash."""
    raw_texts = texts.to_pylist()
    words = Words.of([text.lower() for text in raw_texts])
    shapes = Words.of([_word_shape(text) for text in raw_texts])
    doc_indices = words.owners
    is_run_start = run_start_mask(words.hashes) | run_start_mask(doc_indices)
    shapes = Words(mix64(shapes.hashes + is_run_start), shapes.offsets)

    ngrams = np.stack([*words.ngrams(WORD_NGRAMS), *shapes.ngrams(SHAPE_NGRAMS)])
    features = ngrams.view(np.int64) & (_FIRST_SHAPE_FEATURE - 1)
    features[WORD_NGRAMS:] += _FIRST_SHAPE_FEATURE
    doc_feature_keys = np.sort(features + (doc_indices << FEATURE_BITS), axis=None)
    doc_feature_keys = doc_feature_keys[run_start_mask(doc_feature_keys)]
    offsets = np.searchsorted(
        doc_feature_keys, np.arange(len(raw_texts) + 1) << FEATURE_BITS
    )
    return pa.ListArray.from_arrays(
        offsets, (doc_feature_keys & (N_FEATURES - 1)).astype(np.int32)
    )


def _word_shape(text: bytes) -> bytes:
    char_classes = np.frombuffer(text.translate(_BYTE_TO_SHAPE), dtype=np.uint8)
    return char_classes[
        run_start_mask(char_classes) | ~_IS_SHAPE_CLASS.take(char_classes)
    ].tobytes()


def _split_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, smoothing each class in proportion to its size so that unseen features get 0."""
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / class_totals + 1 / class_totals.min()
    return np.log(positive_freq / negative_freq)


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1.0)


def _compute_margins(
    feature_rows: Sequence[np.ndarray],
    ratios: np.ndarray,
    weights: np.ndarray,
    bias: float,
) -> np.ndarray:
    return (
        np.array(
            [
                weights.take(row) @ _l2_normalize(ratios.take(row))
                for row in feature_rows
            ]
        )
        + bias
    )


def dual_coordinate_descent(
    feature_rows: Sequence[np.ndarray],
    is_positive: np.ndarray,
    ratios: np.ndarray,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus `cost` times the total hinge loss.

    Each step solves for one example's dual variable exactly. Examples whose dual stays at a bound are dropped from
    the active set (shrinking) and rechecked once the others have converged.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    duals = np.zeros(len(feature_rows))
    weights, bias = np.zeros(len(ratios)), 0.0
    rng = np.random.default_rng(0)
    all_indices = range(len(feature_rows))
    active_indices = all_indices
    for _ in range(MAX_EPOCHS):
        updated_indices, max_gradient = [], 0.0
        for i in rng.permutation(active_indices):
            vector = _l2_normalize(ratios.take(feature_rows[i]))
            gradient = signs[i] * (weights.take(feature_rows[i]) @ vector + bias) - 1
            delta = (
                min(max(duals[i] - gradient / (vector @ vector + 1), 0.0), cost)
                - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[feature_rows[i]] += delta * signs[i] * vector
                bias += delta * signs[i]
                updated_indices.append(i)
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= GRADIENT_TOLERANCE and active_indices is all_indices:
            break
        active_indices = (
            updated_indices if max_gradient > GRADIENT_TOLERANCE else all_indices
        )
    return weights, bias


def _out_of_fold_margins(
    feature_rows: Sequence[np.ndarray],
    is_positive: np.ndarray,
    counts: np.ndarray,
    cost: float,
) -> np.ndarray:
    """Compute each example's margin using ratios and weights fitted with its fold held out."""
    margins = np.zeros(len(feature_rows))
    for fold in range(CALIBRATION_FOLDS):
        held_out = slice(fold, None, CALIBRATION_FOLDS)
        train_indices = np.flatnonzero(
            np.arange(len(feature_rows)) % CALIBRATION_FOLDS != fold
        )
        train_counts = counts.copy()
        for row, label in zip(feature_rows[held_out], is_positive[held_out]):
            train_counts[int(label), row] -= 1
        ratios = _log_count_ratios(train_counts)
        fold_params = dual_coordinate_descent(
            [feature_rows[i] for i in train_indices],
            is_positive[train_indices],
            ratios,
            cost,
        )
        margins[held_out] = _compute_margins(
            feature_rows[held_out], ratios, *fold_params
        )
    return margins


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, n_iterations: int = 2000
) -> np.ndarray:
    """Fit the sigmoid's slope and intercept to smoothed labels. Updates use a Hessian bound, so they can't overshoot."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(n_iterations):
        coefficients += step_matrix @ (targets - _sigmoid(design_matrix @ coefficients))
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
