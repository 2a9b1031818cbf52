"""A small recurrent network that forecasts completed credits from a student's sequence of terms.

An Elman (1990) cell runs over the earlier terms. Its final state and the row's context (credits and
admission features) feed one hidden layer, whose output is the fraction of registered credits completed.

Training is data-parallel parameter averaging (McMahan et al., 2017). In each epoch, every Arrow batch
trains its own copy of the weights on minibatches, and Spark averages the copies, weighted by row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.domain import COHORT_COL, ADMISSION_SCORE_COLS, SEED
from termcast.functions.credits import non_negative_load, term_pass_rate
from termcast.functions.numbers import fill_null
from termcast.models.batches import cached_batches, with_batch_columns
from termcast.operators.encoding import CODE_PREFIXES, Scaler, with_category_figures
from termcast.operators.group_means import GroupMeans
from termcast.operators.sequences import SEQUENCE_COLUMNS, SEQUENCE_LENGTH

_CODE_STAT_COLS = [
    f"{prefix}_{stat}"
    for prefix in CODE_PREFIXES.values()
    for stat in ("freq", "target")
]
_CONTEXT_COLS = ("tc_dangky", COHORT_COL, *ADMISSION_SCORE_COLS, *_CODE_STAT_COLS)
_CONTEXT_SIZE = len(_CONTEXT_COLS)
_MINIBATCH_SIZE = 256

EPOCHS = 6


@dataclass(frozen=True)
class InputEncoding:
    """Preprocessing fitted on the training data: frequency and target encodings of the codes, and feature scaling."""

    codes: GroupMeans
    scaler: Scaler

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the encodings and scaler. Sequence statistics use only the latest step, so each earlier term counts once."""
        codes = GroupMeans.fit(
            train_df,
            list(CODE_PREFIXES),
            term_pass_rate(),
            term_pass_rate().isNotNull().cast("int"),
        )
        latest_step = {
            name: F.get(name, F.col("seq_len") - 1) for name in SEQUENCE_COLUMNS
        }
        encoded_df = with_category_figures(train_df, codes, CODE_PREFIXES).withColumns(
            latest_step
        )
        return cls(codes, Scaler.fit(encoded_df, [*_CONTEXT_COLS, *latest_step]))

    def inputs(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return the DataFrame with category encodings, and the input columns: credits, context, sequences and mask."""
        context = [
            fill_null(name, self.scaler.means[name] or 0.0) for name in _CONTEXT_COLS
        ]
        columns = [
            non_negative_load(),
            *context,
            *map(F.col, SEQUENCE_COLUMNS),
            F.col("mask"),
        ]
        return with_category_figures(df, self.codes, CODE_PREFIXES), columns

    def scales(self) -> np.ndarray:
        """Return the means and standard deviations of the context features and of all sequence steps."""
        names = [*_CONTEXT_COLS, *np.repeat(list(SEQUENCE_COLUMNS), SEQUENCE_LENGTH)]
        return np.array(
            [
                (self.scaler.means[name] or 0.0, self.scaler.deviations[name] or 1.0)
                for name in names
            ]
        ).T


def _scale_inputs(columns: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Scale a batch of inputs for the network, leaving the credits and the mask unchanged.

    The arcsinh transform keeps outliers from data entry errors from dominating, while keeping all values distinct.
    """
    mean, std = scales[:, :, None]
    scaled = np.arcsinh((columns[1:-SEQUENCE_LENGTH] - mean) / std)
    return np.vstack([columns[0], scaled, columns[-SEQUENCE_LENGTH:]])


@dataclass(frozen=True, eq=False)
class RecurrentNet:
    """An Elman network with all weights in one flat vector. Methods take a batch from `_scale_inputs`."""

    hidden: int
    weights: np.ndarray

    @staticmethod
    def _shapes(hidden: int) -> list[tuple[int, int]]:
        """Return the weight shapes of the cell, hidden layer and output layer. The last input of each is its bias."""
        return [
            (hidden, hidden + len(SEQUENCE_COLUMNS) + 1),
            (hidden, hidden + _CONTEXT_SIZE + 1),
            (1, hidden + 1),
        ]

    @classmethod
    def initial(cls, hidden: int, seed: int) -> Self:
        rng = np.random.default_rng(seed)
        layers = [
            rng.normal(0, 0.5 / np.sqrt(shape[1]), shape)
            for shape in cls._shapes(hidden)
        ]
        return cls(hidden, _flatten_layers(layers))

    def _layers(self, dtype: np.dtype) -> list[np.ndarray]:
        shapes = self._shapes(self.hidden)
        parts = np.split(
            self.weights.astype(dtype),
            np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])[:-1],
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def _forward(
        self, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        w_cell, w_hidden, w_output = self._layers(columns.dtype)
        bias = np.ones_like(columns[0])
        state = np.zeros((self.hidden, len(bias)), columns.dtype)
        step_cache = []
        for offset in range(1 + _CONTEXT_SIZE, 1 + _CONTEXT_SIZE + SEQUENCE_LENGTH):
            step = columns[offset::SEQUENCE_LENGTH]
            x_cell, mask = np.vstack([state, step]), step[-1]
            new_state = np.tanh(w_cell @ x_cell)
            state = state + mask * (new_state - state)
            step_cache.append((x_cell, new_state, mask))
        x_hidden = np.vstack([state, columns[1 : 1 + _CONTEXT_SIZE], bias])
        x_output = np.vstack([np.tanh(w_hidden @ x_hidden), bias])
        rate = (1 + np.tanh(w_output @ x_output)[0]) / 2
        return rate, x_output, x_hidden, step_cache

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return columns[0] * self._forward(columns)[0]

    def gradient(self, columns: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Compute the gradient of half the mean squared error by backpropagation through time."""
        w_cell, w_hidden, w_output = self._layers(columns.dtype)
        rate, x_output, x_hidden, step_cache = self._forward(columns)
        delta_output = (
            (columns[0] * rate - label)
            * columns[0]
            * 2
            * rate
            * (1 - rate)
            / len(label)
        )[None, :]
        delta_hidden = (w_output[:, :-1].T @ delta_output) * (1 - x_output[:-1] ** 2)
        grad_state = w_hidden[:, : self.hidden].T @ delta_hidden
        grad_w_cell = np.zeros_like(w_cell)
        for x_cell, new_state, mask in reversed(step_cache):
            delta_cell = grad_state * mask * (1 - new_state**2)
            grad_w_cell += delta_cell @ x_cell.T
            grad_state = (
                grad_state * (1 - mask) + w_cell[:, : self.hidden].T @ delta_cell
            )
        return _flatten_layers(
            [grad_w_cell, delta_hidden @ x_hidden.T, delta_output @ x_output.T]
        )

    def trained_on(
        self, columns: np.ndarray, label: np.ndarray, step_size: float
    ) -> Self:
        """Return the network after one pass of minibatch gradient descent with momentum and gradient clipping."""
        net, velocity = self, 0.0
        for start in range(0, len(label), _MINIBATCH_SIZE):
            minibatch = slice(start, start + _MINIBATCH_SIZE)
            gradient = net.gradient(columns[:, minibatch], label[minibatch])
            velocity = 0.8 * velocity + gradient / max(1.0, np.linalg.norm(gradient))
            net = replace(net, weights=net.weights - step_size * velocity)
        return net


def _flatten_layers(layers: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([layer.ravel() for layer in layers])


def fit_recurrent(
    train_df: DataFrame,
    hidden: int = 12,
    epochs: int = EPOCHS,
    step_size: float = 0.05,
    seed: int = SEED,
) -> tuple[InputEncoding, RecurrentNet]:
    """Fit on materialized rows with prior-term sequences, admission features and non-null `tc_hoanthanh`."""
    encoding = InputEncoding.fit(train_df)
    encoded_df, inputs = encoding.inputs(train_df)
    scales = encoding.scales()
    net = RecurrentNet.initial(hidden, seed)

    def prepare_batch(columns: np.ndarray) -> np.ndarray:
        return np.vstack(
            [_scale_inputs(columns[:-1], scales), columns[-1]], dtype=np.float32
        )

    with cached_batches(
        encoded_df.select(*inputs, "tc_hoanthanh"), prepare_batch
    ) as batches:
        for epoch in range(epochs):
            net = _train_averaged_epoch(batches, net, step_size * (1 - epoch / epochs))
    return encoding, net


def _train_averaged_epoch(
    batches: RDD, net: RecurrentNet, step_size: float
) -> RecurrentNet:
    def train_batch(columns: np.ndarray) -> np.ndarray:
        local_net = net.trained_on(columns[:-1], columns[-1], step_size)
        return np.append(local_net.weights, 1.0) * columns.shape[1]

    weighted_sum = batches.map(train_batch).sum()
    if not np.ndim(weighted_sum):
        raise ValueError("There are no rows to fit on")
    return replace(net, weights=weighted_sum[:-1] / weighted_sum[-1])


def with_recurrent_forecast(
    df: DataFrame, encoding: InputEncoding, net: RecurrentNet
) -> DataFrame:
    """Add the network's `prediction` of completed credits. `df` needs the same input columns as the training data."""
    scales = encoding.scales()

    def predict_batch(columns: np.ndarray) -> list[np.ndarray]:
        # Floating-point error in a matrix product varies with a row's batch position; round so equal inputs agree.
        return [net.predict(_scale_inputs(columns, scales)).round(6)]

    return with_batch_columns(*encoding.inputs(df), predict_batch, "prediction double")
