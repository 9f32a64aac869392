"""Toxicity scores from subword-bag embeddings under a linear softmax."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import labelled_sample

_TOKEN = re.compile(r"\w+")
_GRAMS = (3, 4, 5)
#: Odd 64-bit factors of the n-gram hash, one for each place in a gram or token.
_FACTORS = np.random.default_rng(1).integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def subwords(tokens: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each token's marked form ``<token>`` and of all its character n-grams.

    Returns the buckets of all tokens in a row, and where each token's begin
    (every token has at least one).
    """
    codes = np.frombuffer("".join(f"<{t}>" for t in tokens).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 2
    starts = np.cumsum(sizes) - sizes
    token = np.repeat(np.arange(len(tokens)), sizes)
    place = np.arange(len(codes)) - starts[token]
    left = sizes[token] - place
    whole = np.add.reduceat(codes * _FACTORS[place % len(_FACTORS)], starts)
    hashes, owners = [whole], [np.arange(len(tokens))]
    for n in _GRAMS:
        at = np.flatnonzero(left >= n)
        hashes.append(sum(codes[at + i] * _FACTORS[i] for i in range(n)) + np.uint64(n))
        owners.append(token[at])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    mixed = np.concatenate(hashes)[order] * _FACTORS[-1]
    found = (mixed >> np.uint64(32)).astype(np.int64) % buckets
    return found, np.searchsorted(owner[order], np.arange(len(tokens)))


@dataclass(frozen=True)
class SubwordClassifier:
    """Embeddings (buckets x dim), a two-class softmax (dim x 2, and 2 biases) and the passage length in tokens."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    passage: int

    def bucket_scores(self) -> np.ndarray:
        """Each bucket's part in the log-odds of class 1."""
        return (self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])).astype(np.float32)

    def offset(self) -> float:
        return float(self.bias[1] - self.bias[0])


def _means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))


def strongest(scores: np.ndarray, passage: int) -> tuple[int, float]:
    """Start and mean of the run of ``passage`` token scores with the greatest mean (short texts: of all)."""
    if len(scores) <= passage:
        return 0, float(scores.mean()) if len(scores) else 0.0
    total = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
    means = (total[passage:] - total[:-passage]) / passage
    at = int(means.argmax())
    return at, float(means[at])


def _descend(model, passages, y, grams, epochs, rate, rng, batch=128):
    """AdaGrad on the softmax cross-entropy of averaged subword embeddings; changes ``model`` in place."""
    vectors, weights, bias = model.embeddings, model.weights, model.bias
    seen = [np.full_like(x, 1e-6) for x in (vectors, weights, bias)]
    cost = (0.5 / np.maximum(np.bincount(y, minlength=2) / len(y), 1e-9))[y]
    dims = range(vectors.shape[1])
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at : at + batch]
            parts = [grams[t] for r in rows for t in passages[r]]
            tokens = np.fromiter((len(passages[r]) for r in rows), np.int64, len(rows))
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            doc = np.repeat(np.repeat(np.arange(len(rows)), tokens), sizes)
            val = np.repeat(1 / (sizes * np.repeat(tokens, tokens)), sizes)
            used, place = np.unique(np.concatenate(parts), return_inverse=True)
            table = vectors[used]
            mean = np.stack([np.bincount(doc, table[place, d] * val, len(rows)) for d in dims], 1)
            logits = mean @ weights + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            miss = odds / odds.sum(1, keepdims=True)
            miss[np.arange(len(rows)), y[rows]] -= 1
            miss *= cost[rows, None] / len(rows)
            back = miss @ weights.T
            grads = (
                np.stack([np.bincount(place, back[doc, d] * val, len(used)) for d in dims], 1),
                mean.T @ miss,
                miss.sum(0),
            )
            step = rate * (1 - epoch / epochs / 2)
            seen[0][used] += grads[0] ** 2
            vectors[used] -= step * grads[0] / np.sqrt(seen[0][used])
            for value, total, grad in ((weights, seen[1], grads[1]), (bias, seen[2], grads[2])):
                total += grad**2
                value -= step * grad / np.sqrt(total)


def train(
    texts: Iterable[str | None],
    labels: Iterable[int],
    buckets: int = 1 << 17,
    dim: int = 4,
    passage: int = 5,
    rounds: int = 20,
    epochs: int = 2,
    rate: float = 0.5,
    seed: int = 7,
) -> SubwordClassifier:
    """Train embeddings and softmax together on labelled texts.

    A text is class 1 if any passage is, and labels don't say which. The first
    round takes passages spread over each text; later rounds take the one that
    the model so far finds strongest, and keep the ones that misled it in
    texts of class 0. The result depends only on the rows, their order and ``seed``.
    Without rows of both classes there is nothing to learn, and every score is low.
    """
    pairs = [(_TOKEN.findall((t or "").lower()), int(c)) for t, c in zip(texts, labels)]
    pairs = [(tokens, c) for tokens, c in pairs if tokens]
    rng = np.random.default_rng(seed)
    y = np.asarray([c for _, c in pairs], np.int64)
    model = SubwordClassifier(
        rng.normal(0, 0.05, (buckets, dim)), rng.normal(0, 0.5, (dim, 2)), np.zeros(2), passage
    )
    if len(set(y)) < 2:
        model.embeddings[:] = 0
        model.bias[:] = 2.0, -2.0
        return model
    ids: dict[str, int] = {}
    docs = [np.fromiter((ids.setdefault(t, len(ids)) for t in tokens), np.int64, len(tokens)) for tokens, _ in pairs]
    flat, starts = subwords(list(ids), buckets)
    grams = np.split(flat, starts[1:])
    spread = [(k, s) for k, d in enumerate(docs) for s in np.linspace(0, max(0, len(d) - passage), 10, dtype=int)]
    chosen = {(k, int(s)) for k, s in spread}
    misleading: set[tuple[int, int]] = set()
    for _ in range(rounds):
        rows = sorted(chosen | misleading)
        _descend(model, [docs[k][s : s + passage] for k, s in rows], y[[k for k, _ in rows]], grams, epochs, rate, rng)
        scores = _means(model.bucket_scores()[flat], starts)
        chosen = {(k, strongest(scores[d], passage)[0]) for k, d in enumerate(docs)}
        misleading |= {(k, s) for k, s in chosen if y[k] == 0}
    return model


def score_texts(texts: Iterable[str | None], bucket_scores: np.ndarray, offset: float, passage: int) -> np.ndarray:
    """Probability of class 1 for each whole text, from its strongest passage; 0 for texts without words."""
    ids: dict[str, int] = {}
    docs = []
    for text in texts:
        tokens = _TOKEN.findall((text or "").lower())
        docs.append(np.fromiter((ids.setdefault(t, len(ids)) for t in tokens), np.int32, len(tokens)))
    if not ids:
        return np.zeros(len(docs))
    flat, starts = subwords(list(ids), len(bucket_scores))
    scores = _means(bucket_scores[flat], starts)
    odds = np.array([strongest(scores[d], passage)[1] for d in docs]) + offset
    return np.array([len(d) > 0 for d in docs]) / (1 + np.exp(-np.clip(odds, -50, 50)))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_class: int = 2000,
    longest: int = 20_000,
) -> SubwordClassifier:
    """Fit the classifier on at most ``rows_per_class`` labelled texts of each class (see ``labelled_sample``)."""
    rows = labelled_sample(docs, labels, label_col, rows_per_class, longest, id_col, text_col)
    return train(rows["text"], rows["label"])


def toxicity(text: str | Column, model: SubwordClassifier) -> Column:
    """Column of scores from 0 to 1 for a text column; NULL and texts without words get 0."""
    values, offset, passage = model.bucket_scores(), model.offset(), model.passage

    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        step = 500
        parts = [texts.slice(at, step).to_pylist() for at in range(0, len(texts), step)]
        return pa.array(np.concatenate([score_texts(p, values, offset, passage) for p in parts] or [[]]), pa.float64())

    return toxicity_score(text)
