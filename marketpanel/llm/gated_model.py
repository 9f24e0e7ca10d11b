"""A gated recurrent language model in numpy, trained on many texts at once.

A token is a number below ``TOKENS``: the most frequent words have one each,
and the rest share one for each of ``ENDINGS`` kinds of word ending. The output is
factored: first the class, a softmax over ``CLASSES`` groups of frequent words
and all endings, then the word within its group.

Texts lie end to end in lanes that advance together. A lane's state is carried
from one window to the next and cleared where a new text begins, so a text of
any length is read as a whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

CLASSES, IN_CLASS, ENDINGS = 32, 32, 32
WORDS = CLASSES * IN_CLASS
TOKENS = WORDS + ENDINGS
#: The token that ends every text, and that stands before its first word.
END = 0

HIDDEN = 24
LANES = 768
#: Texts to a lane in training, at least: fewer lanes mean more steps of learning.
TEXTS_PER_LANE = 8
#: Steps that errors are carried back.
WINDOW = 24

#: ``embed`` and ``recur`` hold a matrix each for the gate of the old state in the new idea, the gate that keeps it, and the idea.
_SHAPES = {
    "embed": (3, TOKENS, HIDDEN),
    "recur": (3, HIDDEN, HIDDEN),
    "kind": (HIDDEN + 1, CLASSES + ENDINGS),
    "word": (CLASSES, HIDDEN + 1, IN_CLASS),
}
SIZE = sum(int(np.prod(s)) for s in _SHAPES.values())


def parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The named matrices of a flat array of ``SIZE`` numbers, as views."""
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def new_model(seed: int = 1) -> np.ndarray:
    flat = np.random.default_rng(seed).normal(0, 0.08, SIZE).astype(np.float32)
    for name in ("embed", "recur"):
        # Drawn row by row for all three matrices.
        matrices = parts(flat)[name]
        matrices[:] = matrices.reshape(-1, 3, HIDDEN).swapaxes(0, 1).copy()
    return flat


def _choose(x: np.ndarray, weights: np.ndarray, chosen: np.ndarray, grad: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log chance of each row's ``chosen`` column under a softmax of ``x @ weights``, and with ``grad`` the errors of ``x``.

    No number in ``x`` is beyond -1 or 1. Chances are held by columns, as numpy
    is slow to sum many short rows.
    """
    chance = weights.T @ x.T
    # Only large weights can make numbers whose exponentials overflow or all vanish.
    if np.abs(weights).sum(axis=0).max() > 80:
        chance -= chance.max(axis=0)
    flat, at = chance.reshape(-1), chosen * np.int64(len(x)) + np.arange(len(x))
    logs = flat[at]
    np.exp(chance, out=chance)
    total = chance.sum(axis=0)
    logs -= np.log(total)
    if grad is None:
        return logs, None
    chance *= 1 / total
    flat[at] -= 1
    grad += (chance @ x).T
    return logs, (weights[:HIDDEN] @ chance).T


def lanes(lengths: np.ndarray, most: int = LANES) -> list[list[int]]:
    """Numbers of the texts that each lane holds in order, longest lane first.

    Texts go, longest first, to the lane that is shortest so far.
    """
    load = [(0, k) for k in range(min(most, len(lengths)))]
    held: list[list[int]] = [[] for _ in load]
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, k = heapq.heappop(load)
        held[k].append(i)
        heapq.heappush(load, (length + int(lengths[i]), k))
    return [held[k] for _, k in sorted(load, reverse=True)]


class Reader:
    """Runs a model over lanes, window by window."""

    def __init__(self, flat: np.ndarray) -> None:
        self.flat = flat
        self.model = parts(flat)

    def windows(self, texts: Sequence[np.ndarray], most: int = LANES, even: bool = False) -> Iterator[tuple]:
        """States, targets and what the way back needs, of each window in order.

        Lanes lie end to end in memory, and only one window at a time is cut
        from them, so one long text takes no room in the other lanes. Places
        after a lane's last token have text number -1. With ``even``, a window
        over few lanes has more steps, so that all windows are about equally large.
        """
        lengths = np.array([len(text) for text in texts])
        held = lanes(lengths, most)
        order = np.concatenate([np.array(lane) for lane in held])
        tokens = np.concatenate([texts[i] for i in order], dtype=np.int32, casting="same_kind")
        starts = np.cumsum(lengths[order]) - lengths[order]
        owners = np.repeat(order.astype(np.int32), lengths[order])
        begins = np.zeros(len(tokens), dtype=bool)
        begins[starts] = True
        sizes = np.array([lengths[lane].sum() for lane in held])
        lane_starts = np.cumsum(sizes) - sizes
        state = np.zeros((len(held), HIDDEN), dtype=np.float32)
        end = 0
        while end < sizes[0]:
            # Lanes are sorted by length: those that still run are the first ones.
            n = int(np.count_nonzero(sizes > end))
            top, end = end, min(end + WINDOW * (max(1, most // n) if even else 1), int(sizes[0]))
            row = np.arange(top, end)[:, None]
            live = row < sizes[:n]
            at = np.where(live, lane_starts[:n] + row, 0)
            first = begins[at] & live
            before = np.where(live & ~first, tokens[at - 1], END)
            state, trace = self.steps(before, first, state[:n])
            yield trace, np.where(live, tokens[at], END), np.where(live, owners[at], -1), before

    def steps(self, inputs: np.ndarray, first: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict]:
        # Halved, as a gate is (1 + tanh(x / 2)) / 2.
        half = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
        embed, recur = self.model["embed"] * half, self.model["recur"] * half
        # Of every step, the inputs' share of both gates and the idea; the loop completes them in place.
        given = embed.take(inputs, axis=1)
        pull, new = np.empty_like(given[0]), np.empty_like(given[0])
        trace = {"start": state, "first": first, "gates": given[:2], "idea": given[2], "pull": pull, "new": new}
        for t, begins in enumerate(first.any(axis=1).tolist()):
            if begins:
                state = np.where(first[t][:, None], np.float32(0), state)
            gates, idea = given[:2, t], given[2, t]
            gates += state @ recur[:2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            np.matmul(state, recur[2], out=pull[t])
            idea += gates[0] * pull[t]
            np.tanh(idea, out=idea)
            state = np.subtract(state, idea, out=new[t])
            state *= gates[1]
            state += idea
        return state, trace

    def outputs(self, states: np.ndarray, targets: np.ndarray, grad: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural-log chance of each target; with ``grad``, also adds gradients and returns those of the states."""
        kinds = np.where(targets < WORDS, targets // IN_CLASS, targets - WORDS + CLASSES).astype(np.int16)
        # Sorted by kind, the words of a class lie side by side.
        order = np.argsort(kinds, kind="stable")
        kinds, places = kinds[order], targets[order] % IN_CLASS
        ones = np.ones((len(states), HIDDEN + 1), np.float32)
        ones[:, :HIDDEN] = states.take(order, axis=0)
        logs, back = _choose(ones, self.model["kind"], kinds, None if grad is None else grad["kind"])
        edges = np.searchsorted(kinds, np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(edges)):
            own = slice(edges[k], edges[k + 1])
            more, errors = _choose(ones[own], self.model["word"][k], places[own], None if grad is None else grad["word"][k])
            logs[own] += more
            if grad is not None:
                back[own] += errors
        given = np.empty_like(order)
        given[order] = np.arange(len(order))
        return logs[given], None if back is None else back.take(given, axis=0)

    def score(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Natural-log chance of each whole text."""
        total = np.zeros(len(texts))
        for trace, targets, owner, _ in self.windows(texts, even=True) if len(texts) else ():
            live = owner >= 0
            logs, _ = self.outputs(trace["new"][live], targets[live])
            total += np.bincount(owner[live], weights=logs, minlength=len(texts))
        return total

    def learn(self, texts: Sequence[np.ndarray], memory: np.ndarray, rate: float) -> None:
        """One pass over ``texts`` that changes the model in place; ``memory`` sums squared gradients."""
        most = min(LANES, max(16, len(texts) // TEXTS_PER_LANE))
        for trace, targets, owner, inputs in self.windows(texts, most) if len(texts) else ():
            live = owner >= 0
            flat = np.zeros(SIZE, dtype=np.float32)
            grad = parts(flat)
            _, back = self.outputs(trace["new"][live], targets[live], grad)
            errors = np.zeros(trace["new"].shape, np.float32)
            errors[live] = back
            self.back(trace, errors, inputs, grad)
            flat /= int(live.sum())
            memory += flat * flat
            flat *= rate
            flat /= np.sqrt(memory) + 1e-6
            self.flat -= flat

    def back(self, trace: dict, errors: np.ndarray, inputs: np.ndarray, grad: dict) -> None:
        (reset, hold), idea, pull, first = trace["gates"], trace["idea"], trace["pull"], trace["first"]
        old = np.concatenate([trace["start"][None], trace["new"][:-1]])
        old[first] = 0
        recur = self.model["recur"].swapaxes(1, 2)
        inner, through = np.empty_like(pull), np.empty((3, *pull.shape), pull.dtype)
        error = np.zeros_like(pull[0])
        for t in range(len(inputs) - 1, -1, -1):
            error += errors[t]
            leave = 1 - hold[t]
            slope = 1 - idea[t] * idea[t]
            slope *= leave
            np.multiply(error, slope, out=inner[t])
            np.multiply(inner[t], reset[t], out=through[2, t])
            slope = 1 - reset[t]
            slope *= pull[t]
            np.multiply(through[2, t], slope, out=through[0, t])
            error *= hold[t]
            slope = old[t] - idea[t]
            slope *= leave
            np.multiply(error, slope, out=through[1, t])
            for errors_in, matrix in zip(through[:, t], recur, strict=True):
                error += errors_in @ matrix
            error[first[t]] = 0
        grad["recur"] += old.reshape(-1, HIDDEN).T @ through.reshape(3, -1, HIDDEN)
        used = inputs.reshape(-1)
        order = np.argsort(used.astype(np.int16), kind="stable")
        tokens, starts = np.unique(used[order], return_index=True)
        for total, part in zip(grad["embed"], (through[0], through[1], inner), strict=True):
            total[tokens] += np.add.reduceat(part.reshape(-1, HIDDEN).take(order, axis=0), starts)
