"""Text quality from how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import labelled_sample


@dataclass(frozen=True)
class CompressionClassifier:
    """A dictionary of good and one of bad text, and the slope and offset that turn the size difference into log-odds.

    Texts are compressed in pieces of ``piece`` bytes, so that what a piece
    has in common with a dictionary counts as much late in a long text as early.
    """

    good: bytes
    bad: bytes
    slope: float
    offset: float
    piece: int = 512

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        # Without a frame header's extras: every byte that is counted depends on the text.
        def compressor(data: bytes) -> zstandard.ZstdCompressor:
            words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=6)
            return zstandard.ZstdCompressor(dict_data=words, write_dict_id=False, write_content_size=False)

        return [compressor(self.good), compressor(self.bad)]

    def difference(self, text: str | None) -> float:
        """(size by the bad dictionary - size by the good one) / plain size, over a whole text; empty texts: 0."""
        data = (text or "").encode("utf-8", "surrogatepass")
        good = bad = 0
        by_good, by_bad = self._compressors
        for at in range(0, len(data), self.piece):
            part = data[at : at + self.piece]
            good += len(by_good.compress(part))
            bad += len(by_bad.compress(part))
        return (bad - good) / len(data) if data else 0.0

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of good quality for each text."""
        odds = self.slope * np.array([self.difference(t) for t in texts], float) + self.offset
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _dictionary(texts: list[str], size: int, each: int) -> bytes:
    """Excerpts of up to ``each`` bytes from the middle of the texts, up to ``size`` bytes in all."""
    parts, room = [], size
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        at = max(0, (len(data) - each) // 2)
        parts.append(data[at : at + min(each, room)])
        room -= len(parts[-1])
        if room <= 0:
            break
    return b"\n".join(parts)


def _calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic fit by Newton's method, with a weak pull to zero against separable data."""
    scale = x.std() or 1.0
    rows = np.column_stack([x / scale, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        pull = np.array([1e-3, 1e-3]) * len(y)
        hess = rows.T @ (rows * (p * (1 - p))[:, None]) + np.diag(pull)
        beta += np.linalg.solve(hess, rows.T @ (y - p) - pull * beta)
    return float(beta[0] / scale), float(beta[1])


def train(
    texts: Iterable[str], labels: Iterable[int], dictionary_bytes: int = 112_000, excerpt: int = 300
) -> CompressionClassifier:
    """Build both dictionaries from half of the rows and calibrate the difference on the others.

    With no rows, or rows of one class only, the answer is always even odds or that class.
    """
    pairs = [(t, int(c)) for t, c in zip(texts, labels) if t]
    known = {c for _, c in pairs}
    if len(known) < 2:
        return CompressionClassifier(b" " * 8, b" " * 8, 0.0, 4.0 * known.pop() - 2 if known else 0.0)
    by_class = [[t for t, c in pairs if c == k] for k in (0, 1)]
    bad, good = (_dictionary(rows[::2], dictionary_bytes, excerpt) for rows in by_class)
    size = min(len(good), len(bad))
    model = CompressionClassifier(good[:size], bad[:size], 1.0, 0.0)
    held = [(t, k) for k in (0, 1) for t in (by_class[k][1::2] or by_class[k])]
    x = np.array([model.difference(t) for t, _ in held])
    slope, offset = _calibrate(x, np.array([k for _, k in held], float))
    return CompressionClassifier(model.good, model.bad, slope, offset)


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_class: int = 1500,
    longest: int = 20_000,
) -> CompressionClassifier:
    """Fit the classifier on at most ``rows_per_class`` labelled texts of each class (see ``labelled_sample``)."""
    rows = labelled_sample(docs, labels, label_col, rows_per_class, longest, id_col, text_col)
    return train(rows["text"], rows["label"])


def quality(text: str | Column, model: CompressionClassifier) -> Column:
    """Column of scores from 0 to 1 for a text column; NULL and empty texts get the model's offset."""
    fresh = replace(model)  # without compressors, which can't be sent to tasks

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(fresh.scores(t.as_py() for t in texts), pa.float64())

    return quality_score(text)
