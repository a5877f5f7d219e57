"""A small GRU language model that each task trains or evaluates on its own partition.

Symbol 0 ends a document and resets the hidden state. The output is a class-factored softmax: one
layer predicts the class and a second the symbol within it, so a token costs ``2 * n_classes``
logits rather than one per symbol. Documents are batched into parallel sequences and processed in
windows with truncated BPTT: the state carries over, but gradients stop at a window's start.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shelfcast.llm.arrays import lengths_to_bounds, ranges

EOS_SYMBOL = 0
SYMBOL_TYPE = np.dtype("<u2")

_MAX_BATCH_SIZE = 256
# The batch size is reduced if it would result in fewer updates than this.
_MIN_UPDATES = 128
_TOKENS_PER_SCORING_WINDOW = 8192
# Decay rates of Adam's first and second moments (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
# Adam's epsilon, per token. It keeps rare symbols from being updated as fast as frequent ones.
_FLOOR = 2.5e-4


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions: the hidden size, and ``n_classes`` classes of ``n_classes`` symbols each."""

    hidden: int = 16
    n_classes: int = 32

    def __post_init__(self):
        if not 2 <= self.n_classes <= 256:
            raise ValueError("n_classes must be from 2 to 256")

    @property
    def n_symbols(self) -> int:
        return self.n_classes**2

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector of weights or gradients into named views."""
        shapes = self._weight_shapes()
        parts = np.split(
            flat, lengths_to_bounds([np.prod(shape) for shape in shapes.values()])[1:-1]
        )
        return {name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)}

    def initial_weights(self, counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialize weights so that the model predicts the unigram distribution of ``counts``."""
        params = np.zeros(sum(map(np.prod, self._weight_shapes().values())), np.float32)
        weights = self.split(params)
        rng = np.random.default_rng(seed)
        for name, scale in [("embedding", 0.1), ("inward", 0.25), ("recurrent", 0.1)]:
            weights[name][:] = rng.normal(0, scale, weights[name].shape)
        # Spread the update gate biases so that memory timescales range from one step to dozens.
        weights["gate_bias"][1] = np.linspace(-4, 1, self.hidden)
        by_class = counts.reshape(self.n_classes, -1) + 1e-9
        weights["class_bias"][:, 0] = np.log(by_class.sum(axis=1) / by_class.sum())
        weights["member_bias"][..., 0] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return params

    def _weight_shapes(self) -> dict[str, tuple[int, ...]]:
        hidden, n = self.hidden, self.n_classes
        # The leading axis of size 3 indexes the reset gate, update gate and candidate state.
        return {
            "embedding": (self.n_symbols, hidden),
            "inward": (3, hidden, hidden),
            "recurrent": (3, hidden, hidden),
            "gate_bias": (3, 1, hidden),
            "class_weights": (n, hidden),
            "class_bias": (n, 1),
            "member_weights": (n, n, hidden),
            "member_bias": (n, n, 1),
        }


def _softmax(states, weights, bias, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities, one column per state, and the log-probability of each label."""
    values = weights @ states.T
    values += bias
    values -= values.max(axis=0)
    label_logits = values[labels, np.arange(len(labels))]
    totals = np.exp(values, out=values).sum(axis=0)
    values /= totals
    return values, label_logits - np.log(totals)


class Window:
    """Forward pass over one window of a batch, with activations cached for the backward pass."""

    def __init__(
        self, weights: dict, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ):
        self._weights, self._inputs = weights, inputs
        self._recur(state)
        self._predict(targets.ravel())
        self.last_state = self._states[-1]

    def _recur(self, state: np.ndarray) -> None:
        weights = self._weights
        self._embedded = weights["embedding"].take(self._inputs, axis=0)
        self._gates = self._embedded[:, None] @ weights["inward"] + weights["gate_bias"]
        self._echoes = np.empty_like(self._gates)
        self._before, self._states = np.empty((2, *self._embedded.shape), state.dtype)
        steps = zip(
            self._inputs == EOS_SYMBOL,
            self._gates,
            self._echoes,
            self._before,
            self._states,
        )
        for is_doc_start, gates, hidden_proj, prev_state, next_state in steps:
            prev_state[:] = state
            prev_state[is_doc_start] = 0
            np.matmul(prev_state, weights["recurrent"], out=hidden_proj)
            gates[:2] = 0.5 + 0.5 * np.tanh(0.5 * (gates[:2] + hidden_proj[:2]))
            reset, update, candidate = gates
            np.tanh(candidate + reset * hidden_proj[2], out=candidate)
            state = np.add(
                prev_state, update * (candidate - prev_state), out=next_state
            )

    def _predict(self, targets: np.ndarray) -> None:
        weights = self._weights
        n_classes = len(self._weights["class_bias"])
        classes, members = np.divmod(targets, n_classes)
        self._order = np.argsort(classes, kind="stable")
        self._outputs = self._states.reshape(len(targets), -1).take(self._order, axis=0)
        classes, members = classes[self._order], members[self._order]
        class_bounds = pairwise(lengths_to_bounds(np.bincount(classes)).tolist())
        layers = [("class", ..., slice(None), classes)] + [
            ("member", class_index, slice(start, end), members[start:end])
            for class_index, (start, end) in enumerate(class_bounds)
            if start < end
        ]
        self._layers, sorted_log_probs = [], np.zeros(len(targets), self._outputs.dtype)
        for kind, class_index, rows, labels in layers:
            layer = (
                weights[f"{kind}_weights"][class_index],
                weights[f"{kind}_bias"][class_index],
            )
            probs, log_probs = _softmax(self._outputs[rows], *layer, labels)
            sorted_log_probs[rows] += log_probs
            self._layers.append((kind, class_index, rows, labels, probs))
        self.log_likelihoods = np.empty(self._inputs.shape, sorted_log_probs.dtype)
        self.log_likelihoods.put(self._order, sorted_log_probs)

    def backpropagate(self, grads: dict) -> None:
        """Write the negative log-likelihood gradient into the zeroed ``grads``. Call only once."""
        weights = self._weights
        grad_states = self._through_outputs(grads)
        reset, update, candidate = self._gates.swapaxes(0, 1)
        # Derivatives of the hidden state with respect to each gate's pre-activation.
        grad_gates = np.empty_like(self._gates)
        grad_gates[:, 2] = update * (1 - candidate * candidate)
        grad_gates[:, 1] = (self._states - self._before) * (1 - update)
        grad_gates[:, 0] = grad_gates[:, 2] * self._echoes[:, 2] * reset * (1 - reset)
        grad_proj = np.empty_like(grad_gates)
        recurrent_t = weights["recurrent"].swapaxes(1, 2).copy()

        grad_h = np.zeros_like(self.last_state)
        for step in reversed(range(len(grad_gates))):
            grad_h += grad_states[step]
            grad_gates[step] *= grad_h
            grad_proj[step] = grad_gates[step]
            grad_proj[step, 2] *= reset[step]
            grad_h = grad_h * (1 - update[step]) + (grad_proj[step] @ recurrent_t).sum(
                axis=0
            )
            grad_h[self._inputs[step] == EOS_SYMBOL] = 0

        grads["recurrent"][:] = (self._before.swapaxes(1, 2)[:, None] @ grad_proj).sum(
            axis=0
        )
        grads["inward"][:] = (self._embedded.swapaxes(1, 2)[:, None] @ grad_gates).sum(
            axis=0
        )
        grads["gate_bias"][:] = grad_gates.sum(axis=0).sum(axis=1, keepdims=True)
        grad_inputs = (grad_gates @ weights["inward"].swapaxes(1, 2).copy()).sum(axis=1)
        flat_indices = self._inputs[..., None].astype(np.intp) * grad_h.shape[
            1
        ] + np.arange(grad_h.shape[1])
        np.add.at(grads["embedding"].ravel(), flat_indices.ravel(), grad_inputs.ravel())

    def _through_outputs(self, grads: dict) -> np.ndarray:
        """Write the softmax layers' gradients to ``grads``; return the hidden state gradients."""
        grad_outputs = np.zeros_like(self._outputs)
        for kind, class_index, rows, labels, grad_logits in self._layers:
            grad_logits[labels, np.arange(len(labels))] -= 1
            grads[f"{kind}_weights"][class_index] = grad_logits @ self._outputs[rows]
            grads[f"{kind}_bias"][class_index] = grad_logits.sum(axis=1, keepdims=True)
            grad_outputs[rows] += (
                grad_logits.T @ self._weights[f"{kind}_weights"][class_index]
            )
        grad_states = np.empty_like(grad_outputs)
        grad_states[self._order] = grad_outputs
        return grad_states.reshape(self._states.shape)


def _forward_windows(
    weights: dict, targets: np.ndarray, n_steps: int
) -> Iterator[Window]:
    """Yield a forward pass per window of a (time, batch) array, carrying over the hidden state."""
    inputs = np.vstack([np.full_like(targets[:1], EOS_SYMBOL), targets[:-1]])
    state = np.zeros_like(weights["embedding"].take(inputs[0], axis=0))
    for start in range(0, len(targets), n_steps):
        steps = slice(start, start + n_steps)
        window = Window(weights, state, inputs[steps], targets[steps])
        state = window.last_state
        yield window


def train(
    shape: ModelShape,
    initial_params: np.ndarray,
    symbols: np.ndarray,
    n_steps: int,
    lr: float,
) -> np.ndarray:
    """Return the weights after one epoch of Adam over ``symbols``, in windows of ``n_steps``."""
    batch_size = int(
        np.clip(len(symbols) // (n_steps * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
    )
    batch = np.resize(symbols, (batch_size, -(-len(symbols) // batch_size))).T.copy()
    params = initial_params.copy()
    gradient, first_moment, second_moment = np.zeros((3, len(params)), params.dtype)
    grads = shape.split(gradient)
    for step, window in enumerate(
        _forward_windows(shape.split(params), batch, n_steps), start=1
    ):
        gradient[:] = 0
        window.backpropagate(grads)
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        denom = (
            np.sqrt(second_moment / (1 - _SQUARE_DECAY**step))
            + _FLOOR * batch_size * n_steps
        )
        params -= lr / (1 - _MEAN_DECAY**step) * first_moment / denom
    return params


def log_likelihoods(
    shape: ModelShape, params: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each document's log-likelihood (natural log). Each must end with ``EOS_SYMBOL``."""
    lengths = np.diff(bounds)
    # Pack documents into batch rows without splitting: longest first, each into the shortest row.
    row_heap = [
        (0, row) for row in range(min(len(symbols) // lengths.max(), _MAX_BATCH_SIZE))
    ]
    start_steps, rows = np.empty((2, len(lengths)), np.int64)
    for doc_index in np.argsort(-lengths, kind="stable"):
        start_steps[doc_index], rows[doc_index] = step, row = row_heap[0]
        heapq.heapreplace(row_heap, (step + int(lengths[doc_index]), row))

    batch = np.full((len(row_heap), max(row_heap)[0]), EOS_SYMBOL, SYMBOL_TYPE)
    flat_indices = ranges(rows * batch.shape[1] + start_steps, lengths)
    batch.put(flat_indices, symbols)
    n_steps = _TOKENS_PER_SCORING_WINDOW // len(batch)
    windows = _forward_windows(shape.split(params), batch.T.copy(), n_steps)
    token_log_probs = np.hstack([window.log_likelihoods.T for window in windows]).take(
        flat_indices
    )
    return np.add.reduceat(token_log_probs, bounds[:-1], dtype=np.float64)
