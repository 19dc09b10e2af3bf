"""A small convolutional sequence classifier, with training and inference in NumPy.

The architecture follows Kim, "Convolutional neural networks for sentence classification" (2014):
embeddings, filters of several widths, max pooling over the whole sequence and a logistic output.
Optional k-max pooling (Kalchbrenner et al., 2014) keeps each filter's top k activations, which
distinguishes an isolated match from repeated matches.

A batch is a ``Ragged`` with one row of embedding ids per position; each row's embeddings are summed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from degreewatch.llm.ragged import Ragged, ranges

_BATCH_SEQUENCES = 32
_CHUNK_POSITIONS = 1 << 16
_ADAM_RATE, _ADAM_DECAYS = 0.01, (0.9, 0.999)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class _ForwardPass:
    """Forward pass results, including ``pooled`` activations and their window indices, ``peaks``."""

    slots: np.ndarray
    windows: np.ndarray
    peaks: np.ndarray
    pooled: np.ndarray


@dataclass
class ConvNet:
    """Model weights. All filters share one matrix, with narrower ones zero-padded by ``mask``."""

    embeddings: np.ndarray
    filters: np.ndarray
    mask: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        embeddings: np.ndarray,
        widths: Sequence[int],
        filters_per_width: int,
        peaks: int,
        rng: np.random.Generator,
    ) -> Self:
        """Initialize random filters over ``embeddings``, using k-max pooling with k = ``peaks``."""
        fan_in = np.repeat(widths, filters_per_width)[:, None] * embeddings.shape[1]
        mask = np.arange(fan_in.max()) < fan_in
        filters = rng.normal(size=mask.shape) * mask / np.sqrt(fan_in)
        output = rng.normal(scale=0.05, size=(len(mask), peaks))
        weights = (
            embeddings,
            filters,
            mask,
            np.zeros((len(mask), 1)),
            output,
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def logits(self, batch: Ragged) -> np.ndarray:
        """Return the positive-class logit for each sequence, including empty or very long ones."""
        if batch.lengths.max(initial=0) <= _CHUNK_POSITIONS:
            return self._output(self._forward(batch).pooled)
        return self._output(np.stack([self._pool_in_chunks(ids) for ids in batch]))

    def train(
        self,
        examples: Ragged,
        labels: np.ndarray,
        steps: int,
        embedding_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Minimize log loss on random mini-batches, with linear learning rate decay.

        Embeddings are updated with plain SGD so that rare ids do not overfit their examples.
        The other weights are updated with Adam.
        """
        dense_weights = self.filters, self.filter_bias, self.output, self.output_bias
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights))
            for weights in dense_weights
        ]
        for step in range(1, steps + 1):
            indices = rng.integers(len(examples), size=_BATCH_SEQUENCES)
            dense_grads, ids, embedding_grads = self.gradients(
                examples.take(indices), labels[indices]
            )
            lr_scale = 1 - (step - 1) / steps
            np.subtract.at(
                self.embeddings,
                ids,
                (lr_scale * embedding_rate * embedding_grads)[:, None],
            )
            for weights, grad, (exp_avg, exp_avg_sq) in zip(
                dense_weights, dense_grads, moments
            ):
                weights -= lr_scale * _adam_step(grad, exp_avg, exp_avg_sq, step)

    def gradients(
        self, batch: Ragged, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Backpropagate log loss; return dense gradients, embedding id rows and their gradients."""
        forward = self._forward(batch)
        logit_grads = (
            (sigmoid(self._output(forward.pooled)) - labels) / len(batch)
        ).astype(np.float32)
        peak_grads = logit_grads[:, None, None] * self.output * (forward.pooled > 0)
        dense_grads = [
            np.einsum("sfp,sfpi->fi", peak_grads, forward.windows[forward.peaks])
            * self.mask,
            peak_grads.sum(axis=(0, 2))[:, None],
            np.einsum("s,sfp->fp", logit_grads, forward.pooled),
            logit_grads.sum(keepdims=True),
        ]
        slot_to_position = np.full(len(forward.windows) + self._width, -1)
        slot_to_position[forward.slots] = np.arange(len(forward.slots))
        positions = slot_to_position[
            forward.peaks[..., None] + np.arange(self._width)
        ].ravel()
        input_grads = (peak_grads[..., None] * self.filters[:, None]).reshape(
            len(positions), -1
        )
        has_grad = (positions >= 0) & input_grads.any(axis=1)
        return dense_grads, batch.values[positions[has_grad]], input_grads[has_grad]

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return (pooled * self.output).sum(
            axis=(1, 2), dtype=np.float64
        ) + self.output_bias

    def _pool_in_chunks(self, ids: np.ndarray) -> np.ndarray:
        """Pool a long sequence in bounded memory by merging the top k activations of each chunk."""
        pooled = []
        for start in range(0, len(ids) + self.output.shape[1], _CHUNK_POSITIONS):
            chunk = ids[start : start + _CHUNK_POSITIONS + self._width - 1]
            forward = self._forward(
                Ragged.of_lengths(chunk, [len(chunk)]), _CHUNK_POSITIONS
            )
            pooled.append(forward.pooled[0])
        return np.sort(np.hstack(pooled))[:, ::-1][:, : self.output.shape[1]]

    def _forward(self, batch: Ragged, max_windows: int | None = None) -> _ForwardPass:
        # Zero-pad each sequence so that no window spans two, and empty ones have k windows to pool.
        (n_filters, n_peaks), embedding_dim = (
            self.output.shape,
            self.embeddings.shape[1],
        )
        starts = batch.offsets + np.arange(len(batch) + 1) * (n_peaks + self._width - 1)
        slots = ranges(starts[:-1], batch.lengths)
        inputs = np.zeros((starts[-1] + self._width, embedding_dim), np.float32)
        inputs[slots] = sum(self.embeddings.take(ids, axis=0) for ids in batch.values.T)
        windows = sliding_window_view(inputs.ravel(), self.filters.shape[1])[
            ::embedding_dim
        ]

        filter_indices = np.arange(n_filters)
        peak_indices = np.empty((len(batch), n_filters, n_peaks), np.int64)
        peak_values = np.empty(peak_indices.shape, np.float32)
        for row, (start, length) in enumerate(
            zip(starts.tolist(), batch.lengths.tolist())
        ):
            sequence_windows = windows[start : start + length + n_peaks][:max_windows]
            feature_maps = self.filters @ sequence_windows.copy().T
            for rank in range(n_peaks):
                max_indices = feature_maps.argmax(axis=1)
                peak_indices[row, :, rank] = start + max_indices
                peak_values[row, :, rank] = feature_maps[filter_indices, max_indices]
                feature_maps[filter_indices, max_indices] = -np.inf
        return _ForwardPass(
            slots, windows, peak_indices, np.maximum(peak_values + self.filter_bias, 0)
        )


def _adam_step(
    grad: np.ndarray, exp_avg: np.ndarray, exp_avg_sq: np.ndarray, step: int
) -> np.ndarray:
    """Update the moment estimates in place and return the step to subtract from the weights."""
    beta1, beta2 = _ADAM_DECAYS
    exp_avg += (1 - beta1) * (grad - exp_avg)
    exp_avg_sq += (1 - beta2) * (grad**2 - exp_avg_sq)
    return (
        _ADAM_RATE
        * (exp_avg / (1 - beta1**step))
        / (np.sqrt(exp_avg_sq / (1 - beta2**step)) + 1e-8)
    )
