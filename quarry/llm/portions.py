"""Cut Arrow batches of texts into portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def portions(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive texts of about ``size`` bytes together; a longer text is a portion of its own."""
    at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(at // size)) + 1
    for begin, end in zip(np.append(0, cuts), np.append(cuts, len(texts))):
        yield texts.slice(begin, end - begin)
