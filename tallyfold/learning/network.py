"""Loss, gradients and inference for feed-forward networks with ReLU layers and a sigmoid output.

Each layer is a matrix with one row per unit: the bias in column 0, then the incoming weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from tallyfold.learning.passes import arrow_to_matrix
from tallyfold.operators.metrics import PROBABILITY_MARGIN

# Small enough for a chunk to stay in the CPU cache while all networks process it.
CHUNK_ROWS = 2048

Layers = list[np.ndarray]


@dataclass(frozen=True)
class Regulariser:
    """Regularisation settings for hidden layers. Biases and the output layer are not regularised.

    The ``l1`` and ``l2`` penalties apply to both weights and activations, with the activation
    penalty averaged over rows. ``max_norm`` caps the L2 norm of each unit's incoming weights.
    """

    l1: float = 0.0
    l2: float = 0.0
    max_norm: float | None = None

    def slope(self, values: np.ndarray) -> np.ndarray:
        """Return the penalty gradient for weights or activations; the L1 subgradient at 0 is 0."""
        return self.l1 * np.sign(values) + 2 * self.l2 * values

    def capped(self, weights: np.ndarray) -> np.ndarray:
        """Rescale the rows of ``weights`` whose norm exceeds ``max_norm``."""
        if self.max_norm is None:
            return weights
        norms = np.linalg.norm(weights, axis=1, keepdims=True)
        return weights * (self.max_norm / np.maximum(norms, self.max_norm))


def init_layers(layer_sizes: Sequence[int], seed: int) -> Layers:
    """Create layers with Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
    rng, layers = np.random.default_rng(seed), []
    for fan_in, fan_out in pairwise(layer_sizes):
        limit = np.sqrt(6 / (fan_in + fan_out))
        layers.append(
            np.c_[np.zeros(fan_out), rng.uniform(-limit, limit, (fan_out, fan_in))]
        )
    return layers


def absorb_input_scaling(
    layers: Layers, means: np.ndarray, scales: np.ndarray
) -> Layers:
    """Absorb ``(input - mean) * scale`` into the first layer so the network takes raw inputs."""
    weights = layers[0][:, 1:] * scales
    return [np.c_[layers[0][:, 0] - weights @ means, weights], *layers[1:]]


def compute_loss_sums(
    layers: Layers, regulariser: Regulariser, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return ``[row count, log loss, correct predictions, *layer gradients]``, summed over rows.

    The reported loss is clipped; gradients use unclipped cross-entropy plus activation penalties.
    """
    return LossCalculator([(layers, regulariser)])(inputs, labels)[0]


class LossCalculator:
    """Evaluates ``compute_loss_sums`` for several networks, reusable across blocks.

    For small networks, memory allocation costs more than computation, so all networks and blocks
    share one preallocated buffer per layer.
    """

    def __init__(self, networks: Sequence[tuple[Layers, Regulariser]]) -> None:
        self._networks = [
            (layers, _build_backprop_matrices(layers, regulariser))
            for layers, regulariser in networks
        ]
        self._sheets: dict[tuple, list[_LayerBuffer]] = {}

    def __call__(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        chunks = [
            slice(start, start + CHUNK_ROWS)
            for start in range(0, max(len(labels), 1), CHUNK_ROWS)
        ]
        return sum(self._chunk_sums(inputs[chunk], labels[chunk]) for chunk in chunks)

    def _chunk_sums(self, inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        loaded_buffers, sums = {}, []
        for layers, backprop_matrices in self._networks:
            shapes = tuple(layer.shape for layer in layers)
            if shapes not in self._sheets:
                self._sheets[shapes] = [_LayerBuffer(*shape) for shape in shapes]
            if shapes not in loaded_buffers:
                loaded_buffers[shapes] = [
                    buffer.resized(len(labels)) for buffer in self._sheets[shapes]
                ]
                loaded_buffers[shapes][0].inputs[:] = inputs.T
            sums.append(
                _compute_chunk_loss_sums(
                    layers, backprop_matrices, loaded_buffers[shapes], labels
                )
            )
        return np.array(sums)


def predict_network_probability(
    networks: Sequence[Layers], network_index: Column, inputs: Column
) -> Column:
    """Score ``inputs`` with the network at ``network_index``; null if any input is missing."""
    num_features = networks[0][0].shape[1] - 1

    @arrow_udf(DoubleType())
    def probability(network_indices: pa.Array, feature_arrays: pa.Array) -> pa.Array:
        features = arrow_to_matrix(feature_arrays, num_features)
        result = np.full(len(feature_arrays), np.nan)
        valid_mask = ~np.isnan(features).any(axis=1)
        for index, layers in enumerate(networks):
            row_mask = valid_mask & (network_indices.to_numpy() == index)
            result[row_mask] = _forward(layers, features[row_mask])
        return pa.array(result, mask=np.isnan(result))

    return probability(network_index, inputs)


class _LayerBuffer:
    """Preallocated scratch buffer for one layer, with one column per input row.

    ``lines`` stacks the units' backpropagated ``errors`` on top of ``values``, which holds a row of
    ones for the bias followed by the layer's ``inputs``.
    """

    def __init__(self, num_units: int, weights: int) -> None:
        self._units = num_units
        self._height = num_units + weights
        self._memory = np.empty(self._height * CHUNK_ROWS)
        self._zeros = np.zeros((weights - 1) * CHUNK_ROWS)

    def resized(self, num_rows: int) -> Self:
        """Set up contiguous views of the buffer for ``num_rows`` rows, at most ``CHUNK_ROWS``."""
        self.lines = self._memory[: self._height * num_rows].reshape(
            self._height, num_rows
        )
        self.errors, self.values = self.lines[: self._units], self.lines[self._units :]
        self.values[0], self.inputs = 1.0, self.values[1:]
        self.zeros = self._zeros[: self.inputs.size].reshape(self.inputs.shape)
        return self


def _build_backprop_matrices(layers: Layers, regulariser: Regulariser) -> Layers:
    """Return, for each layer after the first, the matrix mapping its buffer to its input errors.

    The activation penalty gradients are included in the same matrix multiplication.
    """
    matrices = []
    for layer in layers[1:]:
        num_inputs = layer.shape[1] - 1
        matrix = np.c_[layer[:, 1:].T, np.full(num_inputs, regulariser.l1)]
        matrices.append(
            np.c_[matrix, 2 * regulariser.l2 * np.eye(num_inputs)]
            if regulariser.l2
            else matrix
        )
    return matrices


def _compute_chunk_loss_sums(
    layers: Layers,
    backprop_matrices: Layers,
    buffers: Sequence[_LayerBuffer],
    labels: np.ndarray,
) -> np.ndarray:
    """Return the loss sums for a chunk whose inputs are already loaded into the first buffer."""
    hidden_layers = list(zip(layers, backprop_matrices, pairwise(buffers)))
    for layer, _, (buffer, next_buffer) in hidden_layers:
        np.matmul(layer, buffer.values, out=next_buffer.inputs)
        np.maximum(next_buffer.inputs, next_buffer.zeros, out=next_buffer.inputs)
    probability = _sigmoid(layers[-1][0] @ buffers[-1].values)

    np.subtract(probability, labels, out=buffers[-1].errors[0])
    for _, matrix, (buffer, next_buffer) in reversed(hidden_layers):
        np.matmul(matrix, next_buffer.lines[: matrix.shape[1]], out=buffer.errors)
        buffer.errors *= (next_buffer.inputs > 0).view(np.uint8)
    gradients = [(buffer.errors @ buffer.values.T).ravel() for buffer in buffers]

    clipped = probability.clip(PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN)
    loss = -np.log(np.abs(1 - labels - clipped)).sum()
    num_correct = np.count_nonzero((probability > 0.5) == labels)
    return np.concatenate([[len(labels), loss, num_correct], *gradients])


def _forward(layers: Layers, activations: np.ndarray) -> np.ndarray:
    """Run the forward pass.

    Using one dot product per row and unit keeps results bitwise identical regardless of batching.
    """
    for layer in layers[:-1]:
        activations = np.maximum(
            np.vecdot(activations[:, None, :], layer[:, 1:]) + layer[:, 0], 0
        )
    return _sigmoid(np.vecdot(activations, layers[-1][0, 1:]) + layers[-1][0, 0])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 700)))
