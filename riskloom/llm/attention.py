"""A small causal self-attention language model in NumPy, with its gradients and optimiser.

One masked attention layer with relative positions and a residual connection feeds a class-factored softmax: the
network predicts the next subword's class, and the subword's probability within that class comes from corpus counts
(J. Goodman, "Classes for Fast Maximum Entropy Training", 2001). This gives a normalised distribution over all token
ids, at a per-token cost that is independent of the vocabulary size.

Texts are processed in sliding windows of ``context`` tokens that advance by ``stride``. Each window predicts only at
its last ``stride`` positions, so every token is scored exactly once and always with context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import as_strided

from riskloom.llm import arrays

_START = 0
_LOGIT_LIMIT = 30
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions.

    The ``own_embeddings`` most frequent subwords get dedicated embeddings; the rest share their class embedding.
    """

    width: int = 16
    context: int = 16
    stride: int = 12
    classes: int = 32
    own_embeddings: int = 2048
    batch_windows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.stride:
            raise ValueError("Windows must overlap, by at most half")

    @property
    def overlap(self) -> int:
        """The number of context-only tokens at the start of each window."""
        return self.context - self.stride


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables from subword id to embedding index, class and within-class log probability."""

    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    log_class_share: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, lexical_order: np.ndarray, config: ModelConfig
    ) -> Self:
        """Build a vocabulary whose classes have roughly equal total frequency.

        Classes are contiguous in lexicographic order, because subwords that share a prefix occur in similar contexts.
        """
        weights = counts + 0.5
        cdf_midpoints = (
            np.cumsum(weights[lexical_order]) - weights[lexical_order] / 2
        ) / weights.sum()
        class_of = np.empty(len(counts), np.intp)
        class_of[lexical_order] = cdf_midpoints * config.classes
        class_totals = np.bincount(class_of, weights, config.classes)
        embedding_of = 1 + class_of
        frequent_ids = np.argsort(-counts, kind="stable")[: config.own_embeddings]
        embedding_of[frequent_ids] = 1 + config.classes + np.arange(len(frequent_ids))
        class_priors = np.maximum(
            class_totals / class_totals.sum(), np.exp(-_LOGIT_LIMIT)
        )
        return cls(
            embedding_of,
            class_of,
            np.log(weights / class_totals[class_of]),
            np.log(class_priors),
        )


class _Weights(NamedTuple):
    """Views into the flat parameter array.

    With a single head, the attention key and output projections are absorbed into ``query`` and ``value``.
    """

    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    own: np.ndarray
    windows: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A language model defined by its config, its vocabulary and a flat parameter array."""

    shape: ModelConfig
    vocabulary: Vocabulary
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, config: ModelConfig, vocabulary: Vocabulary, seed: int = 0
    ) -> Self:
        """Initialise a model whose predictions approximate the unigram distribution."""
        n_parameters = sum(np.prod(shape) for shape in _parameter_shapes(config))
        parameters = (
            np.random.default_rng(seed).normal(0, 0.1, n_parameters).astype(np.float32)
        )
        _unflatten_weights(parameters, config).output[-1] = vocabulary.log_class_share
        return cls(config, vocabulary, parameters)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, given the preceding tokens in the same text."""
        weights = _unflatten_weights(self.parameters, self.shape)
        log_probs = [np.empty(0)]
        for inputs, rows, classes in self._batches(ids, offsets):
            state = self._forward(weights, inputs)
            log_probs.append(
                np.log(
                    state.odds.take(rows * self.shape.classes + classes)
                    / state.totals.take(rows)
                )
            )
        return np.concatenate(log_probs) + self.vocabulary.log_share.take(ids)

    def gradients(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the gradient of each batch's summed negative log-likelihood at the current parameters."""
        weights = _unflatten_weights(self.parameters, self.shape)
        gradient = np.empty_like(self.parameters)
        grads = _unflatten_weights(gradient, self.shape)
        for inputs, rows, classes in self._batches(ids, offsets):
            gradient[:] = 0
            self._backward(weights, grads, inputs, rows, classes)
            yield gradient

    def trained_on(
        self, ids: np.ndarray, offsets: np.ndarray, learning_rate: float
    ) -> Self:
        """Return a copy of the model trained on these texts for one epoch with Adam."""
        # An unpickled array has its own dtype instance, which would force ``np.add.at`` onto its slow path.
        model = type(self)(
            self.shape, self.vocabulary, self.parameters.astype(np.float32)
        )
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        step = 0
        for chunk in arrays.slice_by_size(np.diff(offsets), arrays.CHUNK_BYTES):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            for grad in model.gradients(
                ids[chunk_offsets[0] : chunk_offsets[-1]],
                chunk_offsets - chunk_offsets[0],
            ):
                step += 1
                # The epsilon keeps the moving averages of unused embeddings from decaying into slow subnormal floats.
                grad += 1e-12
                first_moment += (1 - _MOMENTUM) * (grad - first_moment)
                second_moment += (1 - _SCALE_MEMORY) * (grad * grad - second_moment)
                step_size = (
                    learning_rate
                    * (1 - _SCALE_MEMORY**step) ** 0.5
                    / (1 - _MOMENTUM**step)
                )
                model.parameters[:] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
                )
        return model

    def _batches(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's packed inputs, prediction positions (counted after the overlap) and target classes.

        Every text starts in a new window, padded with start tokens, so attention never crosses text boundaries.
        """
        config, lengths = self.shape, np.diff(offsets)
        padded_offsets = arrays.lengths_to_offsets(
            -(-(lengths + config.overlap + 1) // config.stride) * config.stride
        )
        rows = arrays.concat_ranges(padded_offsets[:-1], lengths)
        classes = self.vocabulary.class_of.take(ids)
        packed = np.full(padded_offsets[-1] + config.overlap, _START)
        packed[config.overlap + 1 :][rows] = self.vocabulary.embedding_of.take(ids)
        batch_size = config.batch_windows * config.stride
        for start in range(0, padded_offsets[-1], batch_size):
            first, last = rows.searchsorted((start, start + batch_size))
            yield packed[start : start + batch_size + config.overlap], rows[
                first:last
            ] - start, classes[first:last]

    def _forward(self, weights: _Weights, inputs: np.ndarray) -> _Activations:
        config = self.shape
        embedded = weights.embedding.take(inputs, axis=0)
        residual = embedded[config.overlap :]
        windows = _sliding_windows(embedded, config)
        queries = (residual @ weights.query).reshape(
            len(windows), config.stride, config.width
        )
        attention = queries @ windows.mT
        np.exp(
            attention.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=attention), out=attention
        )
        distances = _relative_positions(config)
        attention *= np.exp(weights.distance)[distances] * (distances >= 0)
        attention /= _row_sums(attention)
        attended = (attention @ windows).reshape(residual.shape)
        hidden = attended @ weights.value
        hidden += residual
        np.tanh(hidden, out=hidden)
        # Fix the last hidden unit at 1 so that its output weights act as the class biases.
        hidden[:, -1] = 1
        exp_logits = hidden @ weights.output
        np.exp(exp_logits, out=exp_logits)
        totals = exp_logits @ np.ones(config.classes, exp_logits.dtype)
        return _Activations(
            residual, windows, queries, attention, attended, hidden, exp_logits, totals
        )

    def _backward(
        self,
        weights: _Weights,
        grads: _Weights,
        inputs: np.ndarray,
        rows: np.ndarray,
        classes: np.ndarray,
    ) -> None:
        config = self.shape
        state = self._forward(weights, inputs)
        inverse_totals = np.zeros_like(state.totals)
        inverse_totals[rows] = 1 / state.totals.take(rows)
        d_logits = np.multiply(state.odds, inverse_totals[:, None], out=state.odds)
        d_logits.ravel()[rows * config.classes + classes] -= 1
        grads.output[:] = state.hidden.T @ d_logits
        d_residual = d_logits @ weights.output.T.copy()
        d_residual *= 1 - state.hidden**2
        grads.value[:] = state.attended.T @ d_residual

        d_attended = (d_residual @ weights.value.T.copy()).reshape(state.queries.shape)
        d_scores = d_attended @ state.windows.mT
        d_scores *= state.attention
        d_scores -= state.attention * _row_sums(d_scores)
        np.add.at(grads.distance, _relative_positions(config), d_scores.sum(axis=0))
        d_queries = (d_scores @ state.windows).reshape(state.own.shape)
        grads.query[:] = state.own.T @ d_queries
        d_residual += d_queries @ weights.query.T.copy()

        d_windows = state.attention.mT @ d_attended
        d_windows += d_scores.mT @ state.queries
        d_embedded = np.concatenate(
            (np.zeros_like(d_residual[: config.overlap]), d_residual)
        )
        for window_slice in (slice(config.overlap), slice(config.overlap, None)):
            target = _sliding_windows(d_embedded, config)[:, window_slice]
            target += d_windows[:, window_slice]
        flat_indices = (
            np.arange(grads.embedding.size)
            .reshape(grads.embedding.shape)
            .take(inputs, axis=0)
        )
        np.add.at(grads.embedding.ravel(), flat_indices.ravel(), d_embedded.ravel())


def _parameter_shapes(config: ModelConfig) -> list[tuple[int, ...]]:
    projection = (config.width, config.width)
    n_embeddings = 1 + config.classes + config.own_embeddings
    return [
        (n_embeddings, config.width),
        projection,
        projection,
        (config.context,),
        (config.width, config.classes),
    ]


def _unflatten_weights(flat: np.ndarray, config: ModelConfig) -> _Weights:
    shapes = _parameter_shapes(config)
    views = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
    return _Weights(*(view.reshape(shape) for view, shape in zip(views, shapes)))


def _sliding_windows(seq: np.ndarray, config: ModelConfig) -> np.ndarray:
    """Return a zero-copy view of the overlapping windows of an embedding sequence."""
    n_windows = (len(seq) - config.overlap) // config.stride
    return as_strided(
        seq,
        (n_windows, config.context, config.width),
        (config.stride * seq.strides[0], *seq.strides),
    )


def _relative_positions(config: ModelConfig) -> np.ndarray:
    """Return the distance from each query position back to each key position; negative for future positions."""
    return np.arange(config.overlap, config.context)[:, None] - np.arange(
        config.context
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis, keeping the input shape. For short rows, a matmul is much faster than a reduction."""
    length = values.shape[-1]
    return (
        values.reshape(-1, length) @ np.ones((length, length), values.dtype)
    ).reshape(values.shape)
