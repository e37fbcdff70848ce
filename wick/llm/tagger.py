"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

#: Characters that a tag may depend on; others share a class by type.
_MARKS = "@.+-()[]_%:/#*, \n\"'="
CLASSES = len(_MARKS) + 5


def encode(text: str) -> np.ndarray:
    """Character classes: digits, lower case, upper case, other letters, marks, rest."""
    return np.array([_MARKS.index(c) + 5 if c in _MARKS else
                     0 if "0" <= c <= "9" else 1 if "a" <= c <= "z" else 2 if "A" <= c <= "Z" else
                     3 if c.isalpha() else 4 for c in text], np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Scores tags per character and decodes the best sequence under the CRF."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        self.weights = {"out": rng.normal(0, 0.3, (2 * hidden, tags)), "bias": np.zeros(tags),
                        "steps": np.zeros((tags, tags))}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.3, (CLASSES, 4 * hidden))
            self.weights[f"{side}_own"] = rng.normal(0, 0.3, (hidden, 4 * hidden))

    def _run(self, side: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, batch, hidden) of one direction, and what training needs."""
        n, h = self.hidden, np.zeros((codes.shape[1], self.hidden))
        cell, states, saved = np.zeros_like(h), np.empty((*codes.shape, n)), []
        given, own = self.weights[f"{side}_in"][codes], self.weights[f"{side}_own"]
        for t in range(len(codes)):
            raw = given[t] + h @ own
            gates, fresh = _sigmoid(raw[:, :3 * n]), np.tanh(raw[:, 3 * n:])
            keep, add, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            before, last = cell, h
            cell = keep * before + add * fresh
            seen = np.tanh(cell)
            h = states[t] = show * seen
            saved.append((keep, add, show, fresh, before, seen, last))
        return states, saved

    def scores(self, codes: np.ndarray, saved: dict | None = None) -> np.ndarray:
        """Tag scores (time, batch, tags) of codes (time, batch)."""
        left, kept_left = self._run("left", codes)
        right, kept_right = self._run("right", codes[::-1])
        states = np.concatenate([left, right[::-1]], axis=2)
        if saved is not None:
            saved.update(left=kept_left, right=kept_right, states=states)
        return states @ self.weights["out"] + self.weights["bias"]

    def _back(self, side: str, codes: np.ndarray, slope: np.ndarray, saved: list, out: dict) -> None:
        own, n = self.weights[f"{side}_own"], self.hidden
        dh, dcell = np.zeros_like(slope[0]), np.zeros_like(slope[0])
        raw = np.empty((*codes.shape, 4 * n))
        out[f"{side}_own"] = np.zeros_like(own)
        for t in range(len(codes) - 1, -1, -1):
            keep, add, show, fresh, before, seen, last = saved[t]
            dh = dh + slope[t]
            dcell = dcell + dh * show * (1 - seen ** 2)
            raw[t] = np.concatenate([dcell * before * keep * (1 - keep), dcell * fresh * add * (1 - add),
                                     dh * seen * show * (1 - show), dcell * add * (1 - fresh ** 2)], 1)
            out[f"{side}_own"] += last.T @ raw[t]
            dh, dcell = raw[t] @ own.T, dcell * keep
        chosen = np.eye(CLASSES)[codes.ravel()]
        out[f"{side}_in"] = chosen.T @ raw.reshape(-1, 4 * n)

    def loss(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of ``tags`` (time, batch) and its gradients."""
        saved: dict = {}
        scores, steps = self.scores(codes, saved), self.weights["steps"]
        length, batch = codes.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + steps, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(steps + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + steps + (scores[1:] + behind[1:])[:, :, None, :]
                       - total[:, None, None]).sum(axis=(0, 1))
        rows, columns = np.indices(tags.shape)
        gold = scores[rows, columns, tags].sum() + steps[tags[:-1], tags[1:]].sum()
        slope[rows, columns, tags] -= 1
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        slope, states, n = slope / batch, saved["states"], self.hidden
        out = {"steps": pairs / batch, "bias": slope.sum(axis=(0, 1)),
               "out": np.einsum("tbh,tbk->hk", states, slope)}
        inner = slope @ self.weights["out"].T
        self._back("left", codes, inner[:, :, :n], saved["left"], out)
        self._back("right", codes[::-1], inner[::-1, :, n:], saved["right"], out)
        return float(total.sum() - gold) / batch, out

    def train(self, codes: np.ndarray, tags: np.ndarray, rounds: int = 200, batch: int = 32,
              rate: float = 0.02, seed: int = 0) -> float:
        """Fit to windows (count, time) by Adam; returns the last loss."""
        rng, loss = np.random.default_rng(seed), 0.0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for i in range(1, rounds + 1):
            rows = rng.integers(0, len(codes), batch)
            loss, slopes = self.loss(codes[rows].T, tags[rows].T)
            for name, slope in slopes.items():
                slope = np.clip(slope, -5, 5)
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope ** 2 - square[name])
                step = (mean[name] / (1 - 0.9 ** i)) / (np.sqrt(square[name] / (1 - 0.99 ** i)) + 1e-8)
                self.weights[name] -= rate * (1 - 0.9 * i / rounds) * step
        return loss

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequences (time, batch) for scores (time, batch, tags)."""
        steps, best, back = self.weights["steps"], scores[0], []
        for row in scores[1:]:
            paths = best[:, :, None] + steps
            back.append(paths.argmax(axis=1))
            best = row + paths.max(axis=1)
        tags = [best.argmax(axis=1)]
        for pointers in reversed(back):
            tags.append(pointers[np.arange(len(pointers)), tags[-1]])
        return np.array(tags[::-1])
