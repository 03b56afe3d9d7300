"""A GRU language model over token ids, with a class-factored softmax.

The next-token probability is P(class) * P(token | class), so a prediction computes a few dozen outputs instead of the
whole vocabulary. Hidden states are column vectors: arrays have one row per hidden unit.

See Cho et al., "Learning phrase representations using RNN encoder-decoder", 2014, and Mikolov et al., "Extensions of
recurrent neural network language model", 2011.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from scoreloom.llm.text import lengths_to_offsets

# The out-of-vocabulary and end-of-document token ids. The remaining ids are ordered by descending frequency.
RARE, END = 0, 1

_SCORING_WINDOW_TOKENS = 8192


class _Weights(NamedTuple):
    """Named views into a flat parameter or gradient vector."""

    embedding: np.ndarray
    input: np.ndarray
    input_bias: np.ndarray
    recurrent: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_token: np.ndarray
    token_bias: np.ndarray


class _Step(NamedTuple):
    """Activations of one GRU time step, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class RecurrentModel:
    """A GRU with all weights flattened into ``vector``. Classes are id ranges delimited by ``class_bounds``."""

    def __init__(
        self, class_bounds: np.ndarray, hidden: int, vector: np.ndarray | None = None
    ) -> None:
        self.class_bounds = class_bounds
        self.hidden = hidden
        self._class_of = np.repeat(
            np.arange(len(class_bounds) - 1, dtype=np.int16), np.diff(class_bounds)
        )
        self.vector = (
            np.zeros(sum(map(math.prod, self._shapes())), np.float32)
            if vector is None
            else vector
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, n_classes: int, hidden: int, seed: int
    ) -> RecurrentModel:
        """Initialize a model to the unigram distribution, with classes balanced by square-root frequency."""
        smoothed = counts + 0.5
        sqrt_cumsum = np.cumsum(np.sqrt(smoothed[END:]))
        splits = END + sqrt_cumsum.searchsorted(
            sqrt_cumsum[-1] * np.arange(1, n_classes - 1) / max(n_classes - 1, 1)
        )
        model = cls(np.unique([RARE, END, *splits, len(counts)]), hidden)
        weights = model._named(model.vector)
        rng = np.random.default_rng(seed)
        weights.embedding[:] = rng.normal(0, 0.3, weights.embedding.shape)
        for matrix in (weights.input, weights.recurrent):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(hidden), matrix.shape)
        class_counts = np.add.reduceat(smoothed, model.class_bounds[:-1])
        weights.class_bias[:, 0] = np.log(class_counts / smoothed.sum())
        weights.token_bias[:, 0] = np.log(smoothed / class_counts[model._class_of])
        return model

    def with_vector(self, vector: np.ndarray) -> RecurrentModel:
        """Return a model with the same architecture and the given weights."""
        return RecurrentModel(self.class_bounds, self.hidden, vector)

    def trained(
        self, ids: np.ndarray, window: int, n_updates: int, lr: float
    ) -> RecurrentModel:
        """Return a copy of the model trained with Adam for one epoch on the concatenated documents in ``ids``.

        The batch size is chosen to give about ``n_updates`` windows. Training uses truncated backpropagation through
        time: the hidden state carries over between windows, but gradients do not.
        """
        batch_size = math.ceil(len(ids) / (window * n_updates))
        shape = (batch_size, math.ceil(len(ids) / batch_size))
        inputs = np.resize(np.roll(ids, 1), shape).T.copy()
        targets = np.resize(ids, shape).T.copy()
        model = self.with_vector(self.vector.copy())
        state = np.zeros((self.hidden, batch_size), self.vector.dtype)
        first_moment = np.zeros_like(self.vector)
        second_moment = np.zeros_like(self.vector)
        for step, start in enumerate(range(0, len(inputs), window), 1):
            _, grad, state = model.gradient(
                inputs[start : start + window], targets[start : start + window], state
            )
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            step_size = (
                lr
                * (1 - 0.9 * start / len(inputs))
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            model.vector -= step_size * first_moment / (np.sqrt(second_moment) + 0.5)
        return model

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed loss, its gradient and the final hidden state for a window of shape (time, batch)."""
        flat_grad = np.zeros_like(self.vector)
        weights = self._named(self.vector)
        grads = self._named(flat_grad)
        units = self.hidden
        embedded = weights.embedding.take(inputs, axis=0)
        input_projs = weights.input @ embedded.transpose(0, 2, 1) + weights.input_bias
        state_masks = (inputs != END).astype(state.dtype)
        steps = []
        for input_proj, mask in zip(input_projs, state_masks):
            steps.append(self._advance(weights, input_proj, state * mask))
            state = steps[-1].after
        states = np.concatenate([step.after for step in steps], axis=1)
        log_probs, d_states = self._predict(weights, states, targets.ravel(), grads)

        d_hidden = np.zeros_like(state)
        d_input_projs = np.empty_like(input_projs)
        d_states = d_states.reshape(units, *inputs.shape)
        for t, step in reversed(list(enumerate(steps))):
            d_hidden += d_states[:, t]
            d_input_proj = d_input_projs[t]
            d_carry = d_hidden * step.gates[:units]
            d_input_proj[2 * units :] = (d_hidden - d_carry) * (
                1 - step.candidate * step.candidate
            )
            d_input_proj[units : 2 * units] = d_input_proj[2 * units :] * step.recalled
            d_input_proj[:units] = d_hidden * (step.before - step.candidate)
            d_input_proj[: 2 * units] *= 2 * step.gates * (1 - step.gates)
            d_state_proj = d_input_proj.copy()
            d_state_proj[2 * units :] *= step.gates[units:]
            grads.recurrent[:] += d_state_proj @ step.before.T
            d_hidden = (d_carry + weights.recurrent.T @ d_state_proj) * state_masks[t]

        grads.input[:] = (d_input_projs @ embedded).sum(axis=0)
        grads.input_bias[:, 0] = d_input_projs.sum(axis=0).sum(axis=1)
        d_embedded = weights.input.T @ d_input_projs
        input_ids = inputs.ravel().astype(np.intp)
        for unit in range(units):
            grads.embedding[:, unit] = np.bincount(
                input_ids, d_embedded[:, unit].ravel(), len(self._class_of)
            )
        return -float(log_probs.sum()), flat_grad, state

    def log_likelihoods(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each ``END``-terminated document ``ids[offsets[i]:offsets[i + 1]]``.

        Documents are batched as packed sequences, longest first, and each keeps its hidden state for its full length.
        """
        weights = self._named(self.vector)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        doc_starts = offsets[order]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        window_starts = np.flatnonzero(
            np.diff(
                lengths_to_offsets(n_active)[:-1] // _SCORING_WINDOW_TOKENS, prepend=-1
            )
        )
        state = np.zeros((self.hidden, len(lengths)), self.vector.dtype)
        totals = np.zeros(len(lengths))
        for start, end in pairwise([*window_starts, len(n_active)]):
            batch_sizes = n_active[start:end]
            step_offsets = lengths_to_offsets(batch_sizes)
            doc_indices = np.arange(step_offsets[-1]) - np.repeat(
                step_offsets[:-1], batch_sizes
            )
            positions = doc_starts[doc_indices] + np.repeat(
                np.arange(start, end), batch_sizes
            )
            input_projs = (
                weights.input @ weights.embedding.take(ids[positions - 1], axis=0).T
                + weights.input_bias
            )
            states = np.empty((self.hidden, len(positions)), state.dtype)
            for left, right in pairwise(step_offsets.tolist()):
                state = self._advance(
                    weights, input_projs[:, left:right], state[:, : right - left]
                ).after
                states[:, left:right] = state
            log_probs, _ = self._predict(weights, states, ids[positions], None)
            totals[order[: batch_sizes[0]]] += np.bincount(doc_indices, log_probs)
        return totals

    def _advance(
        self, weights: _Weights, input_proj: np.ndarray, state: np.ndarray
    ) -> _Step:
        units = self.hidden
        state_proj = weights.recurrent @ state
        gates = 0.5 + 0.5 * np.tanh(input_proj[: 2 * units] + state_proj[: 2 * units])
        candidate = np.tanh(
            input_proj[2 * units :] + gates[units:] * state_proj[2 * units :]
        )
        return _Step(
            state,
            gates,
            state_proj[2 * units :],
            candidate,
            candidate + gates[:units] * (state - candidate),
        )

    def _predict(
        self,
        weights: _Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: _Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``grads``, fill its output layers and also return state gradients."""
        classes = self._class_of.take(targets)
        log_probs, d_class_logits = _softmax(
            weights.to_class @ states + weights.class_bias, classes, grads is not None
        )
        order = np.argsort(classes, kind="stable")
        state_rows = states.T.copy()
        d_state_rows = np.zeros_like(state_rows)
        target_ranges = pairwise(
            lengths_to_offsets(
                np.bincount(classes, minlength=len(weights.to_class))
            ).tolist()
        )
        for (low, high), (start, end) in zip(
            pairwise(self.class_bounds.tolist()), target_ranges
        ):
            if high - low > 1 and end > start:
                indices = order[start:end]
                features = state_rows.take(indices, axis=0)
                logits = (
                    weights.to_token[low:high] @ features.T
                    + weights.token_bias[low:high]
                )
                token_log_probs, d_logits = _softmax(
                    logits, targets[indices] - low, grads is not None
                )
                log_probs[indices] += token_log_probs
                if grads is not None:
                    grads.to_token[low:high], grads.token_bias[low:high, 0] = (
                        d_logits @ features,
                        d_logits.sum(axis=1),
                    )
                    d_state_rows[indices] = d_logits.T @ weights.to_token[low:high]
        if grads is None:
            return log_probs, None
        grads.to_class[:], grads.class_bias[:, 0] = (
            d_class_logits @ state_rows,
            d_class_logits.sum(axis=1),
        )
        return log_probs, weights.to_class.T @ d_class_logits + d_state_rows.T

    def _shapes(self) -> list[tuple[int, int]]:
        vocab_size = len(self._class_of)
        n_classes = len(self.class_bounds) - 1
        units = self.hidden
        encoder_shapes = [
            (vocab_size, units),
            (3 * units, units),
            (3 * units, 1),
            (3 * units, units),
        ]
        return [
            *encoder_shapes,
            (n_classes, units),
            (n_classes, 1),
            (vocab_size, units),
            (vocab_size, 1),
        ]

    def _named(self, vector: np.ndarray) -> _Weights:
        shapes = self._shapes()
        ranges = pairwise(
            lengths_to_offsets([math.prod(shape) for shape in shapes]).tolist()
        )
        return _Weights(
            *[
                vector[start:end].reshape(shape)
                for shape, (start, end) in zip(shapes, ranges)
            ]
        )


def _softmax(
    logits: np.ndarray, targets: np.ndarray, with_grad: bool
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each column's target log probability and, optionally, the cross-entropy gradient. Mutates ``logits``."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if with_grad:
        logits *= 1 / sum_exp
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(sum_exp), logits if with_grad else None
