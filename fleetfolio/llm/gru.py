"""A gated recurrent network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), as tasks run it.

Symbol `s` is member `s % size` of class `s // size`, so a prediction costs two small softmaxes instead of one over
the vocabulary. Symbol `END` closes a document and is also the input before the next one. Lanes of text run side
by side along the last axis of every state.
"""

from itertools import pairwise

import numpy as np

from fleetfolio.llm.adam import Adam
from fleetfolio.llm.batches import concat_ranges

END_SYMBOL = 0

Weights = dict[str, np.ndarray]

_TOKENS_PER_SCORING_WINDOW = 4096
# Gradients are sums over a window's tokens. Those far below one token's worth move a weight only slowly.
_GRADIENT_FLOOR = 0.5


def init_weights(
    counts: np.ndarray, classes: int, width: int, seed: int = 0
) -> Weights:
    """Random weights that predict each symbol by its count. The last column of an output matrix is its bias."""
    random = np.random.default_rng(seed)
    by_class = counts.reshape(classes, -1) + 0.01
    weights = {
        "embedding": random.normal(0, 0.1, (len(counts), width)),
        "input": random.normal(0, width**-0.5, (3 * width, width)),
        "recurrent": random.normal(0, 0.5 * width**-0.5, (3 * width, width)),
        "bias": np.zeros((3 * width, 1)),
        "classes": random.normal(0, 0.05, (classes, width + 1)),
        "members": random.normal(0, 0.05, (*by_class.shape, width + 1)),
    }
    # The units start out remembering from about one word to about twenty.
    weights["bias"][:width, 0] = np.linspace(-2, 3, width)
    weights["classes"][:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
    weights["members"][:, :, -1] = np.log(
        by_class / by_class.sum(axis=1, keepdims=True)
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _forward_step(
    weights: Weights, driven: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """The next state, given what the input adds to the three gates, and what backpropagation needs of this step."""
    width = len(state)
    recalled = weights["recurrent"] @ state
    gates = 0.5 * np.tanh(0.5 * (driven[: 2 * width] + recalled[: 2 * width])) + 0.5
    update, reset = gates[:width], gates[width:]
    candidate = np.tanh(driven[2 * width :] + reset * recalled[2 * width :])
    return candidate + update * (state - candidate), (
        state,
        update,
        reset,
        candidate,
        recalled[2 * width :],
    )


class _HierarchicalSoftmax:
    """Both softmaxes for rows of states. Tokens are sorted by class, so each class takes one matrix product."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        self._weights = weights
        count, size, _ = weights["members"].shape
        self._order = np.argsort((targets // size).astype(np.uint16), kind="stable")
        classes, members = np.divmod(targets[self._order], size)
        bounds = enumerate(
            pairwise(np.searchsorted(classes, np.arange(count + 1)).tolist())
        )
        self._runs = [
            (number, slice(start, end))
            for number, (start, end) in bounds
            if end > start
        ]
        self._states = np.ones((len(states), states.shape[1] + 1), states.dtype)
        self._states[:, :-1] = states.take(self._order, axis=0)

        member_logits = np.empty((size, len(states)), states.dtype)
        for number, run in self._runs:
            np.matmul(
                weights["members"][number],
                self._states[run].T,
                out=member_logits[:, run],
            )
        self._softmaxes, logs = [], 0
        for logits, chosen in (
            (weights["classes"] @ self._states.T, classes),
            (member_logits, members),
        ):
            places = chosen.astype(np.int64) * len(states) + np.arange(len(states))
            logits -= logits.max(axis=0)
            picked = logits.ravel()[places]
            totals = np.exp(logits, out=logits).sum(axis=0)
            logs = logs + picked - np.log(totals)
            self._softmaxes.append((logits, totals, places))
        self.log_probabilities = np.empty_like(logs)
        self.log_probabilities[self._order] = logs

    def backward(self) -> tuple[Weights, np.ndarray]:
        """The gradients of the negative log-likelihood by the output weights and by the states. Works once."""
        for powers, totals, places in self._softmaxes:
            powers *= 1 / totals
            powers.ravel()[places] -= 1
        by_class, by_member = (errors for errors, _, _ in self._softmaxes)
        gradients = {
            "classes": by_class @ self._states,
            "members": np.zeros_like(self._weights["members"]),
        }
        by_state = np.empty_like(self._states)
        for number, run in self._runs:
            errors = by_member[:, run]
            np.matmul(errors, self._states[run], out=gradients["members"][number])
            np.matmul(errors.T, self._weights["members"][number], out=by_state[run])
        by_state += by_class.T @ self._weights["classes"]
        places = np.empty_like(self._order)
        places[self._order] = np.arange(len(places))
        return gradients, by_state.take(places, axis=0)[:, :-1]


def compute_window_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """The loss over a window of steps by lanes, its gradients back to the window's start, and the last state."""
    (steps, lanes), width = inputs.shape, len(state)
    embedded = weights["embedding"].take(inputs, axis=0)
    goes_on = (inputs != END_SYMBOL).astype(state.dtype)
    states = np.empty((steps, lanes, width), state.dtype)
    tape = []
    for step in range(steps):
        state, record = _forward_step(
            weights,
            weights["input"] @ embedded[step].T + weights["bias"],
            state * goes_on[step],
        )
        states[step] = state.T
        tape.append(record)
    output = _HierarchicalSoftmax(weights, states.reshape(-1, width), targets.ravel())
    gradients, by_states = output.backward()

    gradients |= {
        name: np.zeros_like(weights[name]) for name in ("input", "recurrent", "bias")
    }
    by_embedded = np.empty((width, steps, lanes), state.dtype)
    by_state = 0
    for step in reversed(range(steps)):
        before, update, reset, candidate, recalled = tape[step]
        by_state = by_state + np.ascontiguousarray(
            by_states[step * lanes : (step + 1) * lanes].T
        )
        renewed = by_state * (1 - update)
        by_candidate = renewed * (1 - candidate * candidate)
        by_recalled = by_candidate * reset
        by_gates = np.concatenate(
            [
                renewed * update * (before - candidate),
                by_recalled * (1 - reset) * recalled,
                by_candidate,
            ]
        )
        gradients["input"] += by_gates @ embedded[step]
        gradients["bias"] += by_gates.sum(axis=1, keepdims=True)
        by_embedded[:, step] = weights["input"].T @ by_gates
        by_gates[2 * width :] = by_recalled
        gradients["recurrent"] += by_gates @ before.T
        by_state = (by_state * update + weights["recurrent"].T @ by_gates) * goes_on[
            step
        ]
    symbols = inputs.ravel().astype(np.int64)
    columns = [
        np.bincount(symbols, row.ravel(), len(weights["embedding"]))
        for row in by_embedded
    ]
    gradients["embedding"] = np.ascontiguousarray(np.array(columns, state.dtype).T)
    return -float(output.log_probabilities.sum()), gradients, state


def train(
    weights: Weights,
    optimiser: Adam,
    symbols: np.ndarray,
    lane_length: int,
    steps: int,
    rate: float,
) -> None:
    """Learn once from whole documents laid end to end, by backpropagation truncated to windows of `steps`.

    The text is cut into lanes of at most `lane_length`, and each lane's state is carried from window to window.
    """
    lanes = -(-len(symbols) // lane_length)
    shape = (lanes, -(-len(symbols) // lanes))
    inputs, targets = (
        np.ascontiguousarray(np.resize(text, shape).T)
        for text in (np.roll(symbols, 1), symbols)
    )
    state = np.zeros((weights["embedding"].shape[1], lanes), np.float32)
    for start in range(0, len(inputs), steps):
        window = slice(start, start + steps)
        _, gradients, state = compute_window_gradients(
            weights, inputs[window], targets[window], state
        )
        optimiser.step([gradients[name] for name in weights], rate, _GRADIENT_FLOOR)


def log_likelihoods(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """The natural log-probability of each document in `symbols`, with its state carried from start to end.

    Each document has a lane of its own. With the longest first, the lanes still running are always the first ones.
    """
    lengths = np.diff(np.flatnonzero(symbols == END_SYMBOL), prepend=-1)
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    cuts = np.flatnonzero(np.diff(np.cumsum(running) // _TOKENS_PER_SCORING_WINDOW)) + 1
    totals = np.zeros(len(lengths))
    state = np.zeros(
        (weights["embedding"].shape[1], len(lengths)), weights["embedding"].dtype
    )
    for start, end in pairwise([0, *cuts.tolist(), len(running)]):
        widths = running[start:end]
        lane = concat_ranges(np.zeros_like(widths), widths)
        places = first[lane] + np.repeat(np.arange(start, end), widths)
        driven = (
            weights["input"] @ weights["embedding"].take(symbols[places - 1], axis=0).T
            + weights["bias"]
        )
        states = np.empty((len(places), len(state)), state.dtype)
        for low, high in pairwise([0, *np.cumsum(widths).tolist()]):
            state, _ = _forward_step(
                weights, driven[:, low:high], state[:, : high - low]
            )
            states[low:high] = state.T
        totals[order[: widths[0]]] += np.bincount(
            lane,
            _HierarchicalSoftmax(weights, states, symbols[places]).log_probabilities,
        )
    return totals
