"""Score texts for toxicity with a recurrent network over overlapping windows of words.

The network learns from labels of whole documents. At first every window of a
toxic document counts as toxic; later only the windows that the network itself
finds most suspicious do. A document's score follows its two highest windows, as
each word stands in two.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.gated_net import TRIGRAMS, WORDS, Adam, GatedNet, Tokens, _sigmoid
from lakemart.llm.quality import held_out
from lakemart.llm.shingles import find_words, hash_words, slices
from lakemart.llm.tables import utf8

WINDOW, STRIDE = 24, 12
WINDOWS = 8192            # scored at once
DOCUMENTS = 3000          # of each label, to learn from
TEXT_BYTES = 12_000_000   # of text to learn from
STEPS, BATCH = 400, 256
TOXIC_SHARE = 0.1          # of documents that scores are calibrated for

_BREAKS = np.ones(256, bool)   # words are runs of letters, digits and any character beyond ASCII
_BREAKS[128:] = False
for _signs in (b"abcdefghijklmnopqrstuvwxyz", b"0123456789"):
    _BREAKS[list(_signs)] = False


def tokenize(texts: list[bytes]) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Distinct tokens, all windows as token numbers from 1 on (0 pads), and the text of each window."""
    raw, starts, ends, first = find_words(texts, _BREAKS)
    hashes = hash_words(raw, starts, ends)
    distinct, example, number = np.unique(hashes, return_index=True, return_inverse=True)
    begin, size = starts[example], ends[example] - starts[example]
    letters = np.where(_BREAKS[raw], 32, raw).astype(np.int64)
    codes = np.concatenate([[32], letters[:-1]]) * 961 + letters * 31 + np.append(letters[1:], 32) * 7919
    begins = np.cumsum(size) - size
    at = np.repeat(begin - begins, size) + np.arange(size.sum())
    tokens = Tokens((distinct % np.uint64(WORDS)).astype(np.int64), codes[at] % TRIGRAMS, begins)

    words = np.diff(first)
    count = np.where(words > 0, np.maximum(1, -(-(words - STRIDE) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    positions = (first[owner] + place * STRIDE)[:, None] + np.arange(WINDOW)
    inside = positions < first[owner + 1][:, None]
    padded = np.append(number + 1, 0)
    return tokens, np.where(inside, padded[np.where(inside, positions, -1)], 0), owner


def window_logits(net: GatedNet, x: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The logit of each window, some thousand at a time, so that memory doesn't follow the length of a text."""
    return np.concatenate([net.forward(x, windows[at:at + WINDOWS]) for at in range(0, len(windows), WINDOWS)])


def document_logits(net: GatedNet, texts: list[bytes]) -> np.ndarray:
    """For each text the mean of its two highest windows; -inf without words."""
    out = []
    for run in slices(texts):
        tokens, windows, owner = tokenize(run)
        top = np.full((2, len(run)), -np.inf, np.float32)
        if len(windows):
            logits = window_logits(net, net.inputs(tokens), windows)
            order = np.lexsort((-logits, owner))
            first = np.searchsorted(owner, np.unique(owner))
            top[0, owner[first]] = logits[order[first]]
            second = first + 1
            has = second < np.append(first[1:], len(owner))
            top[1, owner[first]] = np.where(has, logits[order[np.minimum(second, len(owner) - 1)]], logits[order[first]])
        out.append(top.mean(axis=0))
    return np.concatenate(out) if out else np.zeros(0, np.float32)


@dataclass
class ToxicityModel:
    net: GatedNet
    slope: float
    offset: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        logits = np.maximum(document_logits(self.net, texts), -30)
        return _sigmoid(np.clip(self.slope * logits + self.offset, -30, 30)).astype(float)


def _batch(tokens: Tokens, windows: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """The windows with tokens of their own."""
    used, number = np.unique(windows, return_inverse=True)
    used, number = (used[1:], number) if used[0] == 0 else (used, number + 1)
    sizes = tokens.sizes()[used - 1]
    begins = np.cumsum(sizes) - sizes
    at = np.repeat(tokens.begins[used - 1] - begins, sizes) + np.arange(sizes.sum())
    return Tokens(tokens.words[used - 1], tokens.trigrams[at], begins), number.reshape(windows.shape)


def train(texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 3) -> ToxicityModel:
    """Learn from texts and their labels (0 or 1)."""
    labels = np.asarray(labels)
    net, rng = GatedNet.fresh(seed), np.random.default_rng(seed)
    tokens, windows, owner = tokenize(texts)
    if len(set(labels.tolist())) < 2 or not len(windows):
        return ToxicityModel(net, 0.0, float(4 * np.mean(labels) - 2) if len(labels) else -1.0)
    clean, toxic = np.flatnonzero(labels[owner] == 0), np.flatnonzero(labels[owner] == 1)
    adam = Adam(net.p)
    for step in range(steps):
        if step and step % (steps // 4 + 1) == 0:
            toxic = _suspicious(net, tokens, windows, owner, labels)
            adam.rate *= 0.6
        rows = np.concatenate([rng.choice(clean, BATCH * 5 // 8), rng.choice(toxic, BATCH * 3 // 8)])
        target = np.repeat([0.0, 1.0], [BATCH * 5 // 8, BATCH * 3 // 8])
        adam.step(net.gradients(*_batch(tokens, windows[rows]), target))
    logits = np.maximum(document_logits(net, texts), -30)
    return ToxicityModel(net, *_logistic_curve(logits, labels))


def _suspicious(net, tokens, windows, owner, labels) -> np.ndarray:
    """Of each toxic text the fifth of its windows that scores highest, one at least."""
    rows = np.flatnonzero(labels[owner] == 1)
    logits = window_logits(net, net.inputs(tokens), windows[rows])
    order = np.lexsort((-logits, owner[rows]))
    begins = np.searchsorted(owner[rows], owner[rows])
    size = np.bincount(owner[rows])[owner[rows]]
    return rows[order[np.arange(len(rows)) - begins < np.maximum(1, size // 5)]]


def _logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities where ``TOXIC_SHARE`` of documents are toxic."""
    weight = np.where(y == 1, TOXIC_SHARE / max((y == 1).sum(), 1), (1 - TOXIC_SHARE) / max((y == 0).sum(), 1))
    z = np.column_stack([x, np.ones(len(x))])
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(np.clip(z @ w, -30, 30))
        slope = z.T @ (weight * (p - y)) + 1e-5 * (w - [1.0, 0.0])
        w -= np.clip(np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 1e-5 * np.eye(2), slope), -1, 1)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, documents: int = DOCUMENTS) -> ToxicityModel:
    """Learn from a sample of labelled documents outside the held-out fifth.

    The sample has up to ``documents`` whole texts of each label, drawn by a hash
    of doc_id, within half of ``TEXT_BYTES`` for each label. Texts over a hundredth
    of that come last, so that they don't crowd out the others. Raises ValueError
    if all texts of a label are too long.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id")).limit(documents) for y in (0, 1)]
    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("body")).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    share, size = TEXT_BYTES // 2, F.length("body")
    rows = rows.select("doc_id", "toxic", F.when(size <= share, F.col("body")).alias("body"), (size > share // 100).alias("long"))
    texts, marks, room, left_out = [], [], {0: share, 1: share}, set()
    for r in rows.orderBy("long", F.xxhash64("doc_id")).toLocalIterator():
        if r.body is None or len(r.body) > room[r.toxic]:
            left_out.add(r.toxic)
            continue
        room[r.toxic] -= len(r.body)
        texts.append(bytes(r.body))
        marks.append(r.toxic)
    if left_out - set(marks):
        raise ValueError(f"All texts labelled toxic = {min(left_out - set(marks))} are longer than {share} bytes")
    return train(texts, np.array(marks))


def score(model: ToxicityModel, text: str = "text"):
    """A column with the probability that a text is toxic; 0 or next to it for null, empty and wordless ones."""
    @F.pandas_udf("double")
    def scores(bodies: pd.Series) -> pd.Series:
        return pd.Series(model.score(bodies.tolist()))

    return scores(utf8(text))
