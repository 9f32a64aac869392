"""Find stretches of words that repeat with a fixed period, such as a phrase said over and over.

Texts are searched in blocks of 1, 2, 4, ... words. A block's nearest other
occurrences are looked up in a suffix array with a wavelet tree. In a periodic
stretch these occurrences form a progression, whose step is the period; the
stretch is then extended word by word as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.portions import portions

RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_SPACE = r"[ \t-\r]+"


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``size`` numbers each, one after the other."""
    ahead = np.cumsum(sizes) - sizes
    return np.repeat(starts - ahead, sizes) + np.arange(sizes.sum())


def _suffix_array(codes: np.ndarray) -> tuple[np.ndarray, Iterator]:
    """Sort the suffixes of ``codes`` by prefix doubling.

    Returns the suffix array and, for each block length 1, 2, 4, ..., the
    length, starts of blocks at its multiples, and the range of the array where suffixes
    begin with the same block. Blocks that occur once are left out.
    """
    order = np.argsort(codes, kind="stable")
    levels = []
    rank = np.empty(len(codes), np.int64)
    size = np.empty(len(codes), np.int64)

    def name(at: np.ndarray, base: np.ndarray, changed: np.ndarray) -> np.ndarray:
        """Give the sorted suffixes ``at`` their ranks; return whether each one's block occurs again."""
        first = np.flatnonzero(changed)
        sizes = np.diff(np.append(first, len(at)))
        rank[at] = np.repeat(base[first], sizes)
        size[at] = np.repeat(sizes, sizes)
        return size[at] > 1

    sorted_codes = codes[order]
    changed = np.append(True, sorted_codes[1:] != sorted_codes[:-1])[: len(codes)]
    slots = np.arange(len(codes))
    repeated = name(order, slots, changed)
    length = 1
    while repeated.any():
        slots = slots[repeated]
        active = order[slots]
        blocks = active[active % length == 0]
        levels.append((length, blocks, rank[blocks], rank[blocks] + size[blocks]))
        # Past the end stands a rank of its own, so no suffix equals one that ends earlier.
        follow = np.where(active + length < len(codes), rank[np.minimum(active + length, len(codes) - 1)], -1)
        by = np.lexsort((follow, rank[active]))
        active, follow, group = active[by], follow[by], rank[active[by]]
        order[slots] = active
        changed = np.append(True, (group[1:] != group[:-1]) | (follow[1:] != follow[:-1]))
        repeated = name(active, slots, changed)
        length *= 2
    return order, levels


def _tree_levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Levels of a wavelet tree over ``values`` from the top bit down: (bit, zeros before each place).

    Only the level at hand is in memory.
    """
    for bit in range(int(values.max()).bit_length() - 1, -1, -1):
        one = (values >> bit & 1).astype(bool)
        yield bit, np.append(0, np.cumsum(~one))
        values = np.concatenate([values[~one], values[one]])


def _smaller(values: np.ndarray, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
    """How many of ``values[low:high]`` are smaller than ``than``, for each query."""
    count = np.zeros(len(low), np.int64)
    for bit, zeros in _tree_levels(values):
        low_zeros, high_zeros = zeros[low], zeros[high]
        one = (than >> bit & 1).astype(bool)
        count += np.where(one, high_zeros - low_zeros, 0)
        low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
        high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
    return count


def _ranked(values: np.ndarray, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """The ``nth`` smallest (from 0) of ``values[low:high]``, for each query."""
    found = np.zeros(len(low), np.int64)
    for bit, zeros in _tree_levels(values):
        low_zeros, high_zeros = zeros[low], zeros[high]
        one = nth >= high_zeros - low_zeros
        nth = np.where(one, nth - (high_zeros - low_zeros), nth)
        found |= one.astype(np.int64) << bit
        low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
        high = np.where(one, zeros[-1] + high - high_zeros, high_zeros)
    return found


def _candidates(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of stretches known to be periodic; each run of four periods holds one of them.

    A run of period p has a block of p to 2p - 1 words whose next or last
    occurrence is p words away, within the block's own length.
    """
    order, levels = _suffix_array(codes)
    if not levels:
        return (np.empty(0, np.int64),) * 3
    length = np.concatenate([np.full(len(at), size) for size, at, _, _ in levels])
    at, low, high = (np.concatenate([level[i] for level in levels]) for i in (1, 2, 3))
    before = _smaller(order, low, high, at)
    found = []
    for step, there in ((1, before + 1 < high - low), (-1, before > 0)):
        near = _ranked(order, low[there], high[there], before[there] + step)
        gap = np.abs(near - at[there])
        fits = (gap <= length[there]) & (2 * gap > length[there])
        first = np.minimum(near, at[there])[fits]
        found.append((first, first + gap[fits] + length[there][fits], gap[fits]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _joined(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of one period that share at least a period's words: the whole has that period too."""
    by = np.lexsort((start, period))
    start, end, period = start[by], end[by], period[by]
    # Ends grow by period, so a running maximum never reaches over to the next period's stretches.
    far = end.max() + 1
    reach = np.maximum.accumulate(end + period * far) - period * far
    new = np.append(True, (period[1:] != period[:-1]) | (start[1:] + period[1:] > reach[:-1]))
    first = np.flatnonzero(new)
    return start[first], reach[np.append(first[1:], len(start)) - 1], period[first]


def _extended(codes: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move both ends of each stretch as far as its period holds.

    Blocks cover a run but for less than two block lengths, at most four periods, at either end.
    """
    room = 4 * period
    right = np.minimum(room, len(codes) - end)
    left = np.minimum(room, start)

    def held(places: np.ndarray, shift: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each stretch, how many of its places in a row equal the word a period away."""
        differ = np.flatnonzero(codes[places] != codes[places + shift])
        begin = np.cumsum(sizes) - sizes
        at = np.searchsorted(differ, begin)
        return np.minimum(np.append(differ, len(places))[at] - begin, sizes)

    more = held(_ranges(end, right), np.repeat(-period, right), right)
    less = held(np.repeat(2 * start - 1, left) - _ranges(start, left), np.repeat(period, left), left)
    return start - less, end + more


def runs(codes: np.ndarray, least_words: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in a sequence of integers, by start, then period.

    A run is a stretch of at least ``least_words`` numbers and four periods
    that can't be extended; its period is the smallest it has.
    """
    start, end, period = _candidates(codes)
    if not len(start):
        return start, end, period
    start, end, period = _joined(start, end, period)
    start, end = _extended(codes, start, end, period)
    long = end - start >= np.maximum(least_words, 4 * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    # The same stretch may also have been found with a multiple of its period.
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    by = np.lexsort((period, start))
    return start[by], (end - start)[by], period[by]


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's words end among all words, and the words."""
    parts = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), _SPACE)
    words = parts.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(real))[parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py()]
    return ends, words.filter(pa.array(real))


def _search(texts: pa.Array, least_words: int) -> pa.StructArray:
    """Runs and collapsed text of each text; the texts are searched together."""
    ends, words = _words(texts)
    begins = np.append(0, ends[:-1])
    text_no = np.repeat(np.arange(len(ends)), ends - begins)
    terms = words.dictionary_encode()
    # Words of different texts never equal each other, so no run crosses over.
    codes = terms.indices.to_numpy().astype(np.int64) + text_no * (len(terms.dictionary) + 1)
    start, length, period = runs(codes, least_words)

    dropped = np.zeros(len(codes) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped[:-1]) == 0
    bounds = np.append(0, np.cumsum(kept))[np.append(0, ends)]
    lists = pa.LargeListArray.from_arrays(pa.array(bounds), words.filter(pa.array(kept)))
    collapsed = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())

    offsets = np.searchsorted(start, np.append(0, ends)).astype(np.int32)
    found = pa.StructArray.from_arrays(
        [pa.array(start - begins[text_no[start]]), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), found), collapsed], ["runs", "collapsed"])


def periodic_runs(text: str | Column, least_words: int = 6, portion: int = 300_000) -> Column:
    """Column (runs, collapsed) for a text column.

    Words are what stands between white space (space, tab to carriage
    return). ``runs`` lists (start, length, period) in words, counted from 0:
    every stretch of at least ``least_words`` words that repeats its first
    ``period`` words at least four times and can't be extended. Runs of different
    periods may overlap. ``collapsed`` is the text with the first period of each run
    only, words joined by single spaces. NULL and empty texts have no runs and collapse to ''.

    Texts are searched about ``portion`` bytes at a time; memory is bounded by that or by the longest text.
    """

    @F.arrow_udf(RUNS)
    def find(texts: pa.Array) -> pa.Array:
        parts = [_search(part, least_words) for part in portions(texts, portion)]
        return pa.concat_arrays(parts)

    return find(text)
