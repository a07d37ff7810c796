"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

Inputs are windows of tokens. A token is a word and the character trigrams in
it; its input is the word's vector plus the mean of the trigrams' vectors. Token
number 0 is padding.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WORDS, TRIGRAMS = 1 << 14, 1 << 12   # hashed vocabularies
WIDTH, HIDDEN = 10, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _sum_by(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Add up the rows of each index."""
    order = np.argsort(index, kind="stable")
    at, begins = np.unique(index[order], return_index=True)
    out = np.zeros((size, rows.shape[1]), np.float32)
    out[at] = np.add.reduceat(rows[order], begins)
    return out


@dataclass
class Tokens:
    """Distinct tokens: hashed words, and for each the slice of its hashed trigrams."""
    words: np.ndarray
    trigrams: np.ndarray
    begins: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.begins, len(self.trigrams)))


@dataclass
class GatedNet:
    p: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 3) -> GatedNet:
        rng = np.random.default_rng(seed)

        def normal(*shape, scale):
            return (rng.normal(size=shape) * scale).astype(np.float32)

        p = {"words": normal(WORDS, WIDTH, scale=0.1), "trigrams": normal(TRIGRAMS, WIDTH, scale=0.3),
             "attend": normal(2 * HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)}
        for d in "fb":
            p |= {f"in_{d}": normal(WIDTH, 3 * HIDDEN, scale=WIDTH**-0.5), f"gate_{d}": np.zeros(3 * HIDDEN, np.float32),
                  f"back_{d}": normal(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5)}
        return cls(p)

    def inputs(self, t: Tokens) -> np.ndarray:
        chars = np.add.reduceat(self.p["trigrams"][t.trigrams], t.begins) / t.sizes()[:, None]
        return self.p["words"][t.words] + chars.astype(np.float32)

    def _steps(self, d: str, projected: np.ndarray, windows: np.ndarray, keep: list | None) -> np.ndarray:
        """Hidden states of one direction, by position."""
        n, back = HIDDEN, self.p[f"back_{d}"]
        h = np.zeros((len(windows), n), np.float32)
        states = np.empty((windows.shape[1], len(windows), n), np.float32)
        for t in range(windows.shape[1]) if d == "f" else reversed(range(windows.shape[1])):
            g, u = projected[windows[:, t]], h @ back
            gates = _sigmoid(g[:, :2 * n] + u[:, :2 * n])
            reset, hold = gates[:, :n], gates[:, n:]
            new = np.tanh(g[:, 2 * n:] + reset * u[:, 2 * n:])
            if keep is not None:
                keep.append((t, h, reset, hold, new, u[:, 2 * n:]))
            h = new + hold * (h - new)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window; ``x`` are the inputs of tokens 1, 2, ..., ``windows`` token numbers."""
        x = np.vstack([np.zeros((1, WIDTH), np.float32), x])
        traces = {d: [] if keep is not None else None for d in "fb"}
        states = np.concatenate([self._steps(d, x @ self.p[f"in_{d}"] + self.p[f"gate_{d}"], windows, traces[d])
                                 for d in "fb"], axis=2)
        weight = np.where(windows.T > 0, states @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.update(x=x, traces=traces, states=states, weight=weight, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, t: Tokens, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        keep: dict = {}
        logits = self.forward(self.inputs(t), windows, keep)
        states, weight, x, n = keep["states"], keep["weight"], keep["x"], HIDDEN
        error = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        pooled = error[:, None] * self.p["out"]
        pull = np.einsum("tbh,bh->tb", states, pooled)
        scores = weight * (pull - (weight * pull).sum(axis=0))
        out = {"out": keep["pooled"].T @ error, "bias": error.sum(keepdims=True), "attend": np.einsum("tb,tbh->h", scores, states)}
        to_states = weight[:, :, None] * pooled + scores[:, :, None] * self.p["attend"]
        to_x = np.zeros_like(x)
        for k, d in enumerate("fb"):
            back = self.p[f"back_{d}"]
            to_back, to_gates = np.zeros_like(back), np.empty((windows.shape[1], len(windows), 3 * n), np.float32)
            later = np.zeros((len(windows), n), np.float32)
            for step, h, reset, hold, new, u in reversed(keep["traces"][d]):
                dh = to_states[step, :, k * n:(k + 1) * n] + later
                dnew = dh * (1 - hold) * (1 - new * new)
                dhold = dh * (h - new) * hold * (1 - hold)
                dreset = dnew * u * reset * (1 - reset)
                du = np.hstack([dreset, dhold, dnew * reset])
                to_gates[step] = np.hstack([dreset, dhold, dnew])
                to_back += h.T @ du
                later = dh * hold + du @ back.T
            to_projected = _sum_by(windows.T.ravel(), to_gates.reshape(-1, 3 * n), len(x))
            out |= {f"back_{d}": to_back, f"in_{d}": x.T @ to_projected, f"gate_{d}": to_projected.sum(axis=0)}
            to_x += to_projected @ self.p[f"in_{d}"].T
        to_x = to_x[1:]
        sizes = t.sizes()
        out["words"] = _sum_by(t.words, to_x, WORDS)
        out["trigrams"] = _sum_by(t.trigrams, np.repeat(to_x / sizes[:, None], sizes, axis=0), TRIGRAMS)
        return out


class Adam:
    def __init__(self, p: dict[str, np.ndarray], rate: float = 0.01):
        self.p, self.rate, self.n = p, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in p.items()}
        self.square = {k: np.zeros_like(v) for k, v in p.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.n += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            rate = self.rate / (1 - 0.9**self.n)
            self.p[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k] / (1 - 0.99**self.n)) + 1e-7)).astype(np.float32)
