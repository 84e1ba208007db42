"""A character tagger in numpy: a bidirectional LSTM with CRF transitions.

Characters enter through a table of gate inputs, one row per character class, so a
step of the network is one matrix product. Training follows the gradient of the
exact sentence likelihood; :meth:`Tagger.decode` returns the best tag sequence.
"""

import numpy as np

#: Printable ASCII has a class each; then come white space, other letters and everything else.
CLASSES = 98


def encode(text: str) -> np.ndarray:
    """One class number per code point."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.where((points >= 32) & (points < 127), points - 32, np.where(points >= 192, 96, 97))
    codes[(points >= 9) & (points <= 13)] = 95
    return codes.astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    """``weights`` names every trained array; ``tags`` is the number of tags."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "out": normal(2 * hidden, tags, scale=0.2),
            "out_bias": np.zeros(tags, np.float32),
            "next": np.zeros((tags, tags), np.float32),
        }
        for way in "fb":
            self.weights[f"{way}_in"] = normal(CLASSES, 4 * hidden, scale=0.3)
            self.weights[f"{way}_rec"] = normal(hidden, 4 * hidden, scale=hidden**-0.5)
            self.weights[f"{way}_in"][:, hidden : 2 * hidden] += 1  # remember at first

    def _run(self, way: str, codes: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states over time for ``codes`` (time, texts); with ``keep`` also what the gradient needs."""
        h_size, rec, table = self.hidden, self.weights[f"{way}_rec"], self.weights[f"{way}_in"]
        h = c = np.zeros((codes.shape[1], h_size), np.float32)
        states, kept = np.empty((*codes.shape, h_size), np.float32), []
        for t in range(len(codes)) if way == "f" else reversed(range(len(codes))):
            z = table[codes[t]] + h @ rec
            gates, g = _sigmoid(z[:, : 3 * h_size]), np.tanh(z[:, 3 * h_size :])
            i, f, o = gates[:, :h_size], gates[:, h_size : 2 * h_size], gates[:, 2 * h_size :]
            before_h, before_c = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = states[t] = o * squashed
            if keep:
                kept.append((t, before_h, before_c, i, f, o, g, squashed))
        return states, kept

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """(time, texts, tags) for ``codes`` (time, texts)."""
        states = np.concatenate([self._run(way, codes, False)[0] for way in "fb"], axis=2)
        return states @ self.weights["out"] + self.weights["out_bias"]

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag of every position (time, texts), and the scores."""
        scores, follow = self.scores(codes), self.weights["next"]
        best, back = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            reach = best[:, :, None] + follow
            back[t] = reach.argmax(axis=1)
            best = reach.max(axis=1) + scores[t]
        path = np.empty(codes.shape, np.int8)
        path[-1] = best.argmax(axis=1)
        column = np.arange(codes.shape[1])
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = back[t, column, path[t]]
        return path, scores

    def _gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of ``tags`` (time, texts)."""
        w, steps, texts = self.weights, len(codes), codes.shape[1]
        runs = {way: self._run(way, codes, True) for way in "fb"}
        states = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        scores = states @ w["out"] + w["out_bias"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + w["next"], 1) + scores[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum((scores[t + 1] + behind[t + 1])[:, None, :] + w["next"], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + w["next"] + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        grad = {"next": pairs.sum(axis=(0, 1))}
        np.subtract.at(grad["next"], (tags[:-1].ravel(), tags[1:].ravel()), 1)
        time, column = np.indices(tags.shape)
        d_scores[time, column, tags] -= 1
        grad["out"] = np.einsum("tnh,tnk->hk", states, d_scores)
        grad["out_bias"] = d_scores.sum(axis=(0, 1))
        d_states = d_scores @ w["out"].T
        for k, way in enumerate("fb"):
            outer = d_states[:, :, k * self.hidden : (k + 1) * self.hidden]
            grad[f"{way}_in"], grad[f"{way}_rec"] = np.zeros_like(w[f"{way}_in"]), np.zeros_like(w[f"{way}_rec"])
            dh = dc = np.zeros((texts, self.hidden), np.float32)
            for t, before_h, before_c, i, f, o, g, squashed in reversed(runs[way][1]):
                dh = dh + outer[t]
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * before_c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                np.add.at(grad[f"{way}_in"], codes[t], dz)
                grad[f"{way}_rec"] += before_h.T @ dz
                dh, dc = dz @ w[f"{way}_rec"].T, dc * f
        return {name: g / texts for name, g in grad.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, passes: int = 4, batch: int = 64, rate: float = 0.02, seed: int = 7) -> None:
        """Fit to ``codes`` and ``tags``, both (texts, time), with Adam and a falling rate."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, step = passes * -(-len(codes) // batch), 0
        for _ in range(passes):
            order = rng.permutation(len(codes))
            for at in range(0, len(codes), batch):
                chosen, step = order[at : at + batch], step + 1
                grad = self._gradient(codes[chosen].T, tags[chosen].T)
                size = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
                now = rate * (1 - 0.9 * step / steps)
                for name, g in grad.items():
                    g = g * min(1.0, 5.0 / (size + 1e-9))
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g**2
                    self.weights[name] -= (now * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
