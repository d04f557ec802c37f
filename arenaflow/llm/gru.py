"""A small gated recurrent language model in numpy, with a class-factored output.

Words 0 to k-1 are the frequent ones, in order of frequency; number k stands
for all others. Every ``PER_CLASS`` frequent words form a class, the others
form the last one. The model gives the probability of the next word's class
and, for frequent words, of the word within its class. So a prediction takes
two short softmaxes instead of one over the vocabulary.
"""

from __future__ import annotations

import heapq

import numpy as np

PER_CLASS = 64
INPUTS, STATES = 16, 32
Parameters = dict[str, np.ndarray]


def new_parameters(counts: np.ndarray, others: float) -> Parameters:
    """A model that predicts plain word frequencies: ``counts`` of the frequent words, ``others`` of the rest."""
    rng = np.random.default_rng(7)
    classes = -(-len(counts) // PER_CLASS)
    table = np.full(classes * PER_CLASS, 1e-6)
    table[:len(counts)] = np.maximum(counts, 1e-6)  # words without a count keep a chance
    table = table.reshape(classes, PER_CLASS)
    mass = np.append(table.sum(axis=1), others + 0.5)
    draw = lambda *shape: rng.normal(0, shape[-2] ** -0.5, shape)
    model = {
        "embed": rng.normal(0, 1, (len(counts) + 1, INPUTS)), "take": draw(INPUTS, 3 * STATES), "carry": draw(STATES, 3 * STATES),
        "bias": np.zeros(3 * STATES), "classes": np.zeros((STATES, classes + 1)), "class_bias": np.log(mass / mass.sum()),
        "words": np.zeros((classes, STATES, PER_CLASS)), "word_bias": np.log(table / table.sum(axis=1, keepdims=True)),
    }
    return {k: v.astype(np.float32) for k, v in model.items()}


def pack(model: Parameters) -> np.ndarray:
    return np.concatenate([v.ravel() for v in model.values()])


def unpack(flat: np.ndarray, like: Parameters) -> Parameters:
    ends = np.cumsum([v.size for v in like.values()])[:-1]
    return {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(like.items(), np.split(flat, ends))}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _step(gates: np.ndarray, state: np.ndarray, carry: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what the backward pass needs."""
    held = state @ carry
    both = _sigmoid(gates[:, :2 * STATES] + held[:, :2 * STATES])
    keep, reset = both[:, :STATES], both[:, STATES:]
    new = np.tanh(gates[:, 2 * STATES:] + reset * held[:, 2 * STATES:])
    return new + keep * (state - new), keep, reset, new, held[:, 2 * STATES:]


def _norm(scores: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax's denominator, a column."""
    top = scores.max(axis=1, keepdims=True)
    return top + np.log(np.exp(scores - top) @ np.ones((scores.shape[1], 1), scores.dtype))


def _output(model: Parameters, states: np.ndarray, words: np.ndarray, grads: Parameters | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each word after each state; with ``grads``, also adds the gradients and returns that of the states."""
    of_class = np.minimum(words // PER_CLASS, model["classes"].shape[1] - 1)
    of_class[words == len(model["embed"]) - 1] = model["classes"].shape[1] - 1
    scores = states @ model["classes"] + model["class_bias"]
    rows = np.arange(len(words))
    norm = _norm(scores)
    found = scores[rows, of_class] - norm[:, 0]
    back = None
    if grads is not None:
        chances = np.exp(scores - norm)
        chances[rows, of_class] -= 1
        grads["classes"] += states.T @ chances
        grads["class_bias"] += chances.sum(axis=0)
        back = chances @ model["classes"].T
    order = np.argsort(of_class, kind="stable")
    cuts = np.searchsorted(of_class[order], np.arange(model["classes"].shape[1]))
    for c, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b:
            continue
        own, place = order[a:b], words[order[a:b]] - c * PER_CLASS
        inner = states[own] @ model["words"][c] + model["word_bias"][c]
        norm = _norm(inner)
        found[own] += inner[np.arange(b - a), place] - norm[:, 0]
        if grads is not None:
            chances = np.exp(inner - norm)
            chances[np.arange(b - a), place] -= 1
            grads["words"][c] += states[own].T @ chances
            grads["word_bias"][c] += chances.sum(axis=0)
            back[own] += chances @ model["words"][c].T
    return found, back


def lanes(lengths: np.ndarray, most: int = 512) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Place texts one after another in parallel lanes: ``(lane, first step, steps, number of lanes)``.

    The longest text sets how many steps are needed. Texts are placed longest
    first, each in the emptiest lane, so that hardly more steps are taken.
    """
    width = min(most, max(1, -(-int(lengths.sum()) // int(lengths.max()))))
    lane, start = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free = [(0, k) for k in range(width)]
    for i in np.argsort(-lengths, kind="stable").tolist():
        used, k = free[0]
        lane[i], start[i] = k, used
        heapq.heapreplace(free, (used + int(lengths[i]), k))
    return lane, start, max(free)[0], width


def stream(words: np.ndarray, rows: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(inputs, targets, owners, places)`` of all words in order, each text followed by its end.

    The input of a text's first word is -1, which also clears the state.
    """
    lengths = np.diff(rows) + 1
    owners = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(lengths) - lengths
    places = np.arange(len(owners)) - first[owners]
    targets = np.full(len(owners), end)
    targets[places < lengths[owners] - 1] = words
    inputs = np.append(-1, targets[:-1])
    inputs[first] = -1
    return inputs, targets, owners, places


def layout(words: np.ndarray, rows: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(inputs, targets, owners)``, steps x lanes, with every text whole in one lane; -1 where a lane is empty."""
    lane, start, steps, width = lanes(np.diff(rows) + 1)
    given, wanted, owner, places = stream(words, rows, end)
    inputs, targets, owners = (np.full((steps, width), -1) for _ in range(3))
    where = start[owner] + places, lane[owner]
    inputs[where], targets[where], owners[where] = given, wanted, owner
    return inputs, targets, owners


def strips(words: np.ndarray, rows: np.ndarray, end: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(inputs, targets)``, steps x lanes: all texts as one stream, cut into ``width`` lanes of equal length."""
    given, wanted, _, _ = stream(words, rows, end)
    steps = -(-len(given) // width)
    fill = (0, steps * width - len(given))
    return tuple(np.pad(part, fill, constant_values=-1).reshape(width, steps).T for part in (given, wanted))


def log_likelihood(model: Parameters, words: np.ndarray, rows: np.ndarray, end: int, window: int = 64) -> np.ndarray:
    """Natural log probability of each text with its end. The state goes on from window to window."""
    inputs, targets, owners = layout(words, rows, end)
    gates = np.concatenate([model["embed"] @ model["take"], np.zeros((1, 3 * STATES), np.float32)]) + model["bias"]
    out, state = np.zeros(len(rows) - 1), np.zeros((inputs.shape[1], STATES), np.float32)
    for at in range(0, len(inputs), window):
        part = inputs[at:at + window]
        states = np.empty((*part.shape, STATES), np.float32)
        for t, given in enumerate(part):
            states[t] = state = _step(gates[given], state * (given >= 0)[:, None], model["carry"])[0]
        real = targets[at:at + window] >= 0
        found, _ = _output(model, states[real], targets[at:at + window][real])
        out += np.bincount(owners[at:at + window][real], found, len(out))
    return out


def train(
    model: Parameters, words: np.ndarray, rows: np.ndarray, end: int, window: int = 32, width: int = 256, rate: float = 0.01
) -> Parameters:
    """One pass of truncated backpropagation through time over all words of the texts, with Adam's steps.

    ``width`` places of the texts are read side by side. The state goes on from
    window to window, and is lost only where the texts are cut into lanes.
    """
    inputs, targets = strips(words, rows, end, width)
    model = {k: v.copy() for k, v in model.items()}
    mean, power = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    state = np.zeros((inputs.shape[1], STATES), np.float32)
    for turn, at in enumerate(range(0, len(inputs), window), 1):
        part, wanted = inputs[at:at + window], targets[at:at + window]
        grads = {k: np.zeros_like(v) for k, v in model.items()}
        embedded = np.concatenate([model["embed"], np.zeros((1, INPUTS), np.float32)])[part]
        gates = embedded @ model["take"] + model["bias"]
        befores, states, keep, reset, new, held = np.empty((6, *part.shape, STATES), np.float32)
        for t, given in enumerate(part):
            befores[t] = state * (given >= 0)[:, None]
            states[t], keep[t], reset[t], new[t], held[t] = _step(gates[t], befores[t], model["carry"])
            state = states[t]
        real = wanted >= 0
        _, back = _output(model, states[real], wanted[real], grads)
        errors = np.zeros_like(states)
        errors[real] = back
        # How the parts of a step answer to an error in its state, for the whole window at once.
        by_keep, by_new, by_reset = (befores - new) * keep * (1 - keep), (1 - keep) * (1 - new * new), held * reset * (1 - reset)
        to_gates, to_held, later = np.empty_like(gates), np.empty_like(gates), np.zeros_like(state)
        for t in range(len(part) - 1, -1, -1):
            error = errors[t] + later
            inner = error * by_new[t]
            to_held[t, :, :STATES] = error * by_keep[t]
            to_held[t, :, STATES:2 * STATES] = inner * by_reset[t]
            to_held[t, :, 2 * STATES:] = inner * reset[t]
            to_gates[t, :, 2 * STATES:] = inner
            later = (error * keep[t] + to_held[t] @ model["carry"].T) * (part[t] >= 0)[:, None]
        to_gates[:, :, :2 * STATES] = to_held[:, :, :2 * STATES]
        flat = to_gates.reshape(-1, 3 * STATES)
        grads["carry"] += befores.reshape(-1, STATES).T @ to_held.reshape(-1, 3 * STATES)
        grads["take"] += embedded.reshape(-1, INPUTS).T @ flat
        grads["bias"] += flat.sum(axis=0)
        order = np.argsort(part, axis=None, kind="stable")
        given, first = np.unique(part.ravel()[order], return_index=True)
        by_word = np.add.reduceat((flat @ model["take"].T)[order], first)
        grads["embed"][given[given >= 0]] = by_word[given >= 0]
        count = max(1, int(real.sum()))
        for k, grad in grads.items():
            grad /= count
            mean[k] += 0.1 * (grad - mean[k])
            power[k] += 0.01 * (grad * grad - power[k])
            model[k] -= rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(power[k] / (1 - 0.99**turn)) + 1e-6)
    return model
