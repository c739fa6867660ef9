"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

Inputs have shape (steps, windows, features), where windows are the batch dimension. A padding mask
of shape (steps, windows) is true at the steps that hold a word. Internally, the batch is the last
axis so that each gate is a contiguous array. Both directions are stacked along a leading axis.
"""

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Randomly initialise a network with ``hidden_size`` hidden units per direction."""
    parameters = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "query": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class ForwardResult:
    """The logit of each window and the activations cached for the backward pass."""

    logits: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray
    steps: list[tuple[np.ndarray, ...]]


def forward(
    parameters: Parameters,
    inputs: np.ndarray,
    mask: np.ndarray,
    *,
    remember: bool = False
) -> ForwardResult:
    """Run the bidirectional GRU over each window and apply attention pooling.

    Set ``remember`` to cache the per-step activations that ``backward`` requires.
    """
    seq_len, batch_size, _ = inputs.shape
    hidden_size = parameters["recurrent"].shape[2]
    step_masks = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)
    state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
    step_cache = []
    for step in range(seq_len):
        step_input = inputs[[step, -1 - step]]
        input_proj = parameters["input"] @ step_input.transpose(0, 2, 1)
        input_proj += parameters["gate_bias"]
        hidden_proj = parameters["recurrent"] @ state
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:] * step_masks[step]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * hidden_proj[:, 2 * hidden_size :]
        )
        if remember:
            step_cache.append(
                (
                    step_input,
                    state,
                    reset,
                    update,
                    candidate,
                    hidden_proj[:, 2 * hidden_size :],
                )
            )
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    scores = np.where(mask, parameters["query"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = parameters["output"] @ states
    logits = (attention * step_logits).sum(axis=0) + parameters["bias"]
    return ForwardResult(logits, states, attention, step_logits, step_cache)


def backward(
    parameters: Parameters, result: ForwardResult, grad_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate the logit gradients and return the parameter and input gradients."""
    seq_len, state_size, batch_size = result.states.shape
    hidden_size = state_size // 2
    grad_step_logits = result.attention * grad_logits
    grad_scores = grad_step_logits * (
        result.votes - (result.logits - parameters["bias"])
    )
    gradients = {name: np.zeros_like(values) for name, values in parameters.items()}
    gradients["bias"] += grad_logits.sum()
    gradients["output"] += np.einsum("suw,sw->u", result.states, grad_step_logits)
    gradients["query"] += np.einsum("suw,sw->u", result.states, grad_scores)
    grad_from_pooling = (
        grad_step_logits[:, None] * parameters["output"][:, None]
        + grad_scores[:, None] * parameters["query"][:, None]
    )

    grad_inputs = np.zeros(
        (seq_len, batch_size, parameters["input"].shape[2]), grad_from_pooling.dtype
    )
    grad_state = np.zeros((2, hidden_size, batch_size), grad_from_pooling.dtype)
    for step in reversed(range(seq_len)):
        step_input, state, reset, update, candidate, candidate_hidden_proj = (
            result.steps[step]
        )
        grad_state[0] += grad_from_pooling[step, :hidden_size]
        grad_state[1] += grad_from_pooling[-1 - step, hidden_size:]
        grad_candidate = grad_state * update * (1 - candidate**2)
        grad_update = grad_state * (candidate - state) * update * (1 - update)
        grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
        grad_input_proj = np.concatenate(
            [grad_reset, grad_update, grad_candidate], axis=1
        )
        grad_hidden_proj = np.concatenate(
            [grad_reset, grad_update, grad_candidate * reset], axis=1
        )
        gradients["input"] += grad_input_proj @ step_input
        gradients["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
        gradients["recurrent"] += grad_hidden_proj @ state.transpose(0, 2, 1)
        grad_step_input = grad_input_proj.transpose(0, 2, 1) @ parameters["input"]
        grad_inputs[step] += grad_step_input[0]
        grad_inputs[-1 - step] += grad_step_input[1]
        grad_state = (
            grad_state * (1 - update)
            + parameters["recurrent"].transpose(0, 2, 1) @ grad_hidden_proj
        )
    return gradients, grad_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Perform a single optimisation step."""
        self._steps += 1
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.01 * (gradients[name] ** 2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-6
            self._parameters[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
