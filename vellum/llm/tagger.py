"""A character tagger: a bidirectional LSTM with conditional-random-field transitions, in numpy.

Characters are numbers below 128 (all others share 127).  Tags are 0 for text outside of
any span, and for span kind ``k`` the tags ``2k + 1`` at its beginning and ``2k + 2`` after that.
"""

from __future__ import annotations

import numpy as np

ALPHABET = 128


def encode(text: str) -> np.ndarray:
    """The characters of a text as numbers below ``ALPHABET``."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), ALPHABET - 1).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    def __init__(self, kinds: int, hidden: int = 16, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, 2 * kinds + 1
        shapes = {"out": (2 * hidden, self.tags), "bias": (self.tags,), "moves": (self.tags, self.tags)}
        for side in "fb":  # forwards and backwards
            shapes |= {f"x{side}": (ALPHABET, 4 * hidden), f"h{side}": (hidden, 4 * hidden)}
        self.weights = {k: draw.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
        for side in "fb":
            self.weights[f"x{side}"][:, hidden:2 * hidden] += 1  # remember at first

    def _run(self, side: str, chars: np.ndarray, keep: bool):
        """The LSTM over rows of characters; ``keep`` also returns what training needs."""
        size, (rows, length) = self.hidden, chars.shape
        inputs, recur = self.weights[f"x{side}"], self.weights[f"h{side}"]
        h, c = np.zeros((rows, size), np.float32), np.zeros((rows, size), np.float32)
        out, steps = np.empty((length, rows, size), np.float32), []
        for t in range(length):
            gates = inputs[chars[:, t]] + h @ recur
            g, (i, f, o) = np.tanh(gates[:, 3 * size:]), np.split(_sigmoid(gates[:, :3 * size]), 3, axis=1)
            before, last = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if keep:
                steps.append((i, f, o, g, before, c, last))
        return out, steps

    def emissions(self, chars: np.ndarray, keep: bool = False):
        """A value for each position, row and tag."""
        forwards, a = self._run("f", chars, keep)
        backwards, b = self._run("b", chars[:, ::-1], keep)
        states = np.concatenate((forwards, backwards[::-1]), axis=2)
        values = states @ self.weights["out"] + self.weights["bias"]
        return (values, states, a, b) if keep else values

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row."""
        values, moves = self.emissions(chars), self.weights["moves"]
        best, links = values[0], []
        for row in values[1:]:
            paths = best[:, :, None] + moves
            links.append(paths.argmax(axis=1))
            best = np.take_along_axis(paths, links[-1][:, None], axis=1)[:, 0] + row
        tags = [best.argmax(axis=1)]
        for link in reversed(links):
            tags.append(np.take_along_axis(link, tags[-1][:, None], axis=1)[:, 0])
        return np.array(tags[::-1]).T

    def _back(self, side: str, chars: np.ndarray, steps: list, slope: np.ndarray, out: dict) -> None:
        """Carry the slope of the LSTM's states back to its weights."""
        recur = self.weights[f"h{side}"]
        later_h = later_c = np.zeros_like(slope[0])
        own, inputs = np.zeros_like(recur), []
        for t in range(len(steps) - 1, -1, -1):
            i, f, o, g, before, c, last = steps[t]
            h, top = slope[t] + later_h, np.tanh(c)
            dc = later_c + h * o * (1 - top ** 2)
            gates = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), h * top * o * (1 - o), dc * i * (1 - g ** 2)), axis=1)
            inputs.append(gates)
            own += last.T @ gates
            later_h, later_c = gates @ recur.T, dc * f
        used = (chars.T[::-1].ravel()[:, None] == np.arange(ALPHABET)).astype(recur.dtype)
        out[f"x{side}"], out[f"h{side}"] = used.T @ np.concatenate(inputs), own

    def slopes(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood of the tags, and its slope for each weight."""
        values, states, forwards, backwards = self.emissions(chars, keep=True)
        moves, (length, rows, _) = self.weights["moves"], values.shape
        alpha, beta = np.empty_like(values), np.zeros_like(values)
        alpha[0] = values[0]
        for t in range(1, length):
            alpha[t] = values[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
            beta[-t - 1] = _log_sum(moves + (values[-t] + beta[-t])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        at = np.arange(length)[:, None], np.arange(rows)[None, :], tags.T
        slope = np.exp(alpha + beta - total[:, None])
        slope[at] -= 1
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (values[1:] + beta[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        loss = (total.sum() - values[at].sum() - moves[tags[:, :-1], tags[:, 1:]].sum()) / rows
        out = {"moves": pairs, "bias": slope.sum(axis=(0, 1)), "out": np.einsum("trh,trk->hk", states, slope, optimize=True)}
        inner = slope @ self.weights["out"].T
        self._back("f", chars, forwards, inner[:, :, :self.hidden], out)
        self._back("b", chars[:, ::-1], backwards, inner[::-1, :, self.hidden:], out)
        return float(loss), {k: v / rows for k, v in out.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, epochs: int = 8, rows: int = 64, rate: float = 0.02) -> "Tagger":
        """Adam over shuffled rows."""
        draw, step = np.random.default_rng(3), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = draw.permutation(len(chars))
            for at in range(0, len(order), rows):
                own, step = order[at:at + rows], step + 1
                _, slopes = self.slopes(chars[own], tags[own])
                for k, slope in slopes.items():
                    slope = np.clip(slope, -5, 5)
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                    change = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
                    self.weights[k] -= np.float32(rate * (1 - 0.9 * epoch / epochs)) * change.astype(np.float32)
        return self
