"""A character tagger in numpy: bidirectional LSTM with CRF transitions."""

from __future__ import annotations

import numpy as np

#: Sizes of the character embedding and of each direction's state.
EMBEDDING, STATE = 12, 20


def character_codes(text: str) -> np.ndarray:
    """The number of every character: ASCII as it is, 1 for all else."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes > 127, 1, codes).astype(np.uint8)


def encode_characters(texts: list[str], length: int) -> np.ndarray:
    """Texts as rows of character numbers, with 0 after the end."""
    out = np.zeros((len(texts), length), np.uint8)
    for row, text in zip(out, texts, strict=True):
        row[: len(text)] = character_codes(text)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, tuple]:
    """States over time for inputs (time, rows, features), and what the way back needs."""
    steps, rows, _ = x.shape
    size = u.shape[0]
    ahead = x @ w + b
    states, cells = np.zeros((steps + 1, rows, size), x.dtype), np.zeros((steps + 1, rows, size), x.dtype)
    gates = np.zeros((steps, rows, 4 * size), x.dtype)
    for t in range(steps):
        z = ahead[t] + states[t] @ u
        gates[t, :, : 3 * size] = _sigmoid(z[:, : 3 * size])
        gates[t, :, 3 * size :] = np.tanh(z[:, 3 * size :])
        keep, write, show, new = np.split(gates[t], 4, axis=1)
        cells[t + 1] = keep * cells[t] + write * new
        states[t + 1] = show * np.tanh(cells[t + 1])
    return states[1:], (x, states, cells, gates)


def _lstm_back(d_states: np.ndarray, saved: tuple, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, ...]:
    x, states, cells, gates = saved
    steps, rows, size = d_states.shape
    d_z = np.zeros((steps, rows, 4 * size), x.dtype)
    d_state, d_cell = np.zeros((rows, size), x.dtype), np.zeros((rows, size), x.dtype)
    for t in range(steps - 1, -1, -1):
        keep, write, show, new = np.split(gates[t], 4, axis=1)
        shown = np.tanh(cells[t + 1])
        d_state = d_state + d_states[t]
        d_cell = d_cell + d_state * show * (1 - shown**2)
        d_z[t] = np.concatenate(
            [d_cell * cells[t] * keep * (1 - keep), d_cell * new * write * (1 - write), d_state * shown * show * (1 - show), d_cell * write * (1 - new**2)], axis=1
        )
        d_state, d_cell = d_z[t] @ u.T, d_cell * keep
    flat = d_z.reshape(-1, 4 * size)
    return d_z @ w.T, x.reshape(len(flat), -1).T @ flat, states[:-1].reshape(len(flat), -1).T @ flat, flat.sum(axis=0)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Gives every character one of `labels` tags; trained by `fit`, used by `tag`."""

    def __init__(self, labels: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"embedding": draw(128, EMBEDDING) * 4, "out": draw(2 * STATE, labels), "bias": np.zeros(labels, np.float32), "moves": np.zeros((labels, labels), np.float32)}
        for way in "ab":
            self.p |= {f"w{way}": draw(EMBEDDING, 4 * STATE), f"u{way}": draw(STATE, 4 * STATE), f"b{way}": np.zeros(4 * STATE, np.float32)}
            self.p[f"b{way}"][:STATE] = 1

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        p, x = self.p, self.p["embedding"][codes.T]
        ahead, saved_a = _lstm(x, p["wa"], p["ua"], p["ba"])
        back, saved_b = _lstm(x[::-1], p["wb"], p["ub"], p["bb"])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ p["out"] + p["bias"], (both, saved_a, saved_b)

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every tag at every place, and the expected number of moves between tags."""
        steps, moves = len(scores), self.p["moves"]
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)[:, None]
        expected = np.zeros_like(moves)
        for t in range(1, steps):
            expected += np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + back[t] - total)[:, None, :]).sum(axis=0)
        return np.exp(ahead + back - total), expected

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 8, rows: int = 64, rate: float = 0.01) -> None:
        """Adam on the negative log-likelihood of the tag sequences."""
        rng, p = np.random.default_rng(1), self.p
        mean, square, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
        steps = epochs * -(-len(codes) // rows)
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for start in range(0, len(order), rows):
                batch = order[start : start + rows]
                x, gold = codes[batch], tags[batch].T
                scores, (both, saved_a, saved_b) = self._scores(x)
                error, moves = self._marginals(scores)
                error[np.arange(len(gold))[:, None], np.arange(len(batch)), gold] -= 1
                np.subtract.at(moves, (gold[:-1], gold[1:]), 1)
                flat = error.reshape(-1, error.shape[2])
                g = {"out": both.reshape(len(flat), -1).T @ flat, "bias": flat.sum(axis=0), "moves": moves}
                d_both = error @ p["out"].T
                d_a, g["wa"], g["ua"], g["ba"] = _lstm_back(d_both[:, :, :STATE], saved_a, p["wa"], p["ua"])
                d_b, g["wb"], g["ub"], g["bb"] = _lstm_back(d_both[::-1, :, STATE:], saved_b, p["wb"], p["ub"])
                g["embedding"] = np.zeros_like(p["embedding"])
                np.add.at(g["embedding"], x.T, d_a + d_b[::-1])
                step += 1
                norm = np.sqrt(sum(float((v**2).sum()) for v in g.values()))
                slower = rate * (1 - step / (steps + 1))
                for k, v in g.items():
                    v = v * min(1, 50 / (norm + 1e-9)) / len(batch)
                    mean[k] += 0.1 * (v - mean[k])
                    square[k] += 0.01 * (v**2 - square[k])
                    p[k] -= (slower * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def _read(self, codes: np.ndarray) -> np.ndarray:
        """The scores of `_scores`, without what training needs: rows stand side by side, so each step works on whole lines of memory."""
        p, (rows, steps) = self.p, codes.shape
        labels = len(p["bias"])
        scores = np.empty((steps, labels, rows), np.float32)
        scores[:] = p["bias"][:, None]
        letters, columns = np.ascontiguousarray(p["embedding"].T), np.ascontiguousarray(codes.T).astype(np.intp)
        # A gate's sigmoid is (1 + tanh of half its input) / 2. Its last half is left to what uses it, so cells and states stand doubled.
        half = np.repeat(np.float32([0.5, 1]), [3 * STATE, STATE])
        for k, way in enumerate("ab"):
            weights = np.ascontiguousarray((np.vstack([p[f"u{way}"] / 2, p[f"w{way}"], p[f"b{way}"]]) * half).T)
            out = np.ascontiguousarray(p["out"][k * STATE : (k + 1) * STATE].T / 2)
            inputs = np.ones((STATE + EMBEDDING + 1, rows), np.float32)
            state, letter = inputs[:STATE], inputs[STATE:-1]
            state[:] = 0
            cells, z = np.zeros((STATE, rows), np.float32), np.empty((4 * STATE, rows), np.float32)
            gates, (keep, write, show, new) = z[: 3 * STATE], np.split(z, 4)
            for t in range(steps) if way == "a" else range(steps - 1, -1, -1):
                np.take(letters, columns[t], axis=1, out=letter, mode="clip")
                np.matmul(weights, inputs, out=z)
                np.tanh(z, out=z)
                gates += 1
                cells *= keep
                cells *= 0.5
                write *= new
                cells += write
                np.multiply(cells, 0.5, out=state)
                np.tanh(state, out=state)
                state *= show
                scores[t] += out @ state
        return scores.transpose(0, 2, 1)

    def _plain(self, scores: np.ndarray) -> np.ndarray:
        """Rows whose best tags are 0 throughout, as no move between tags can make up for what another tag loses anywhere."""
        moves = self.p["moves"]
        back = max(0.0, float(moves[1:, 0].max() - moves[0, 0]))
        there = np.maximum(moves[:, 1:].max(axis=0) - moves[0, 0], 0)
        return ((scores[:, :, 1:] + there).max(axis=2) + back < scores[:, :, 0]).all(axis=0)

    def tag(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of every row, and the probability of each of its tags (not worked out, and 1, in rows without any tag but 0)."""
        tags, chances = np.zeros(codes.shape, np.int64), np.ones(codes.shape, np.float32)
        scores = self._read(codes)
        open_rows = np.flatnonzero(~self._plain(scores))
        if len(open_rows):
            tags[open_rows], chances[open_rows] = self._decode(np.ascontiguousarray(scores[:, open_rows]))
        return tags, chances

    def _decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chances, _ = self._marginals(scores)
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        rows = np.arange(scores.shape[1])
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.p["moves"]
            came[t] = paths.argmax(axis=1)
            best = scores[t] + paths.max(axis=1)
        tags = np.zeros(scores.shape[:2], np.int64)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t][rows, tags[t]]
        return tags.T, np.take_along_axis(chances, tags[:, :, None], 2)[:, :, 0].T
