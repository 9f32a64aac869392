"""Find benchmark items inside documents by size-partitioned MinHash and exact shingle containment."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

_WORD = re.compile(r"\w+")
_BLOCK = 8
_CHARS_AT_ONCE = 2_000_000
_FILTER_BITS = 20
#: Odd factors: one for each word of a shingle, and one for each MinHash permutation.
_ODD = np.random.default_rng(3).integers(1, 2**63, 256, np.uint64) | np.uint64(1)


def shingles(texts: Iterable[str | None], words: int) -> list[np.ndarray]:
    """64-bit hashes of each text's runs of ``words`` words, in order.

    Words are runs of letters, digits and underscores, lower-cased. A text
    with fewer words has one run, all of them; one without words has none.
    """
    ids: dict[str, int] = {}
    docs = []
    for text in texts:
        found = _WORD.findall((text or "").lower())
        docs.append(np.fromiter((ids.setdefault(w, len(ids)) for w in found), np.int64, len(found)))
    digest = xxhash.xxh64_intdigest
    names = np.fromiter((digest(w.encode("utf-8", "surrogatepass")) for w in ids), np.uint64, len(ids))
    out = []
    for doc in docs:
        width = min(words, len(doc))
        n = len(doc) - width + 1 if width else 0
        total = np.full(n, width, np.uint64)
        for i in range(width):
            total += names[doc[i : i + n]] * _ODD[i % 100]
        out.append((total ^ (total >> np.uint64(31))) * _ODD[100])
    return out


def _size_class(n: int) -> int:
    """Items of up to 8, 16, 32, ... shingles share a class; the class is that bound."""
    return max(_BLOCK, 1 << (n - 1).bit_length())


class _Items:
    """A bounded part of the benchmark: shingle sets, and MinHash signatures by size class."""

    def __init__(self, items: list[tuple[int, np.ndarray]], hashes: int):
        self.ids = [i for i, _ in items]
        self.sets = [np.unique(s) for _, s in items]
        classes = defaultdict(list)
        for at, own in enumerate(self.sets):
            classes[_size_class(len(own))].append(at)
        self.tables = {}
        mask = np.uint64((1 << _FILTER_BITS) - 1)
        for bound, members in classes.items():
            rows = []
            for k in range(hashes):
                lowest = np.array([(self.sets[m] * _ODD[128 + k]).min() for m in members], np.uint64)
                order = np.argsort(lowest)
                seen = np.zeros(1 << _FILTER_BITS, bool)
                seen[(lowest >> np.uint64(16)) & mask] = True
                rows.append((lowest[order], np.array(members)[order], np.packbits(seen)))
            self.tables[bound] = rows

    def candidates(self, docs: list[np.ndarray]) -> set[tuple[int, int]]:
        """(document, item) places that agree on a MinHash in some passage.

        Passages of twice a size class's bound start every bound shingles, so
        an item lies whole in one of them and fills a fair part of it,
        however long the document is.
        """
        filled = [(at, d) for at, d in enumerate(docs) if len(d)]
        if not filled:
            return set()
        # Repeating a document's last shingle fills its last block and changes no minimum.
        padded = np.concatenate([np.pad(d, (0, -len(d) % _BLOCK), "edge") for _, d in filled])
        columns = np.ascontiguousarray(padded.reshape(-1, _BLOCK).T)
        blocks = np.array([-(-len(d) // _BLOCK) for _, d in filled])
        first = np.cumsum(blocks) - blocks
        layout = {}
        for bound in self.tables:
            step = bound // _BLOCK
            groups = -(-blocks // step)
            owner = np.repeat(np.arange(len(filled)), groups)
            place = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
            layout[bound] = (first[owner] + place * step, owner, np.flatnonzero(owner[1:] == owner[:-1]))
        found = set()
        mask = np.uint64((1 << _FILTER_BITS) - 1)
        for k in range(len(next(iter(self.tables.values())))):
            factor = _ODD[128 + k]
            lowest = columns[0] * factor
            for row in columns[1:]:
                np.minimum(lowest, row * factor, out=lowest)
            for bound, (starts, owner, pairs) in layout.items():
                values, members, seen = self.tables[bound][k]
                passage = np.minimum.reduceat(lowest, starts)
                passage[pairs] = np.minimum(passage[pairs], passage[pairs + 1])
                spot = ((passage >> np.uint64(16)) & mask).astype(np.int64)
                likely = np.flatnonzero((seen[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8)) & 1)
                low = np.searchsorted(values, passage[likely], "left")
                high = np.searchsorted(values, passage[likely], "right")
                for at in np.flatnonzero(high > low):
                    doc = filled[owner[likely[at]]][0]
                    found.update((doc, int(m)) for m in members[low[at] : high[at]])
        return found

    def contained(self, docs: list[np.ndarray], least: float) -> Iterator[tuple[int, int, float]]:
        """(document place, item id, share of the item's shingles in the document) of at least ``least``."""
        last, own = -1, np.zeros(0, np.uint64)
        for doc, item in sorted(self.candidates(docs)):
            if doc != last:
                last, own = doc, np.unique(docs[doc])
            wanted = self.sets[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            share = float((own[at] == wanted).mean())
            if share >= least:
                yield doc, self.ids[item], share


def _search(items: _Items, words: int, least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            at = 0
            while at < len(texts):
                part, chars, begin = [], 0, at
                while at < len(texts) and chars < _CHARS_AT_ONCE:
                    part.append(texts[at].as_py())
                    chars += len(part[-1] or "")
                    at += 1
                hits = [(ids[begin + d], i, s) for d, i, s in items.contained(shingles(part, words), least)]
                if hits:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*hits), (pa.int64(), pa.int64(), pa.float64()))],
                        ["_doc", "_item", "containment"],
                    )

    return run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    words: int = 5,
    least: float = 0.8,
    hashes: int = 64,
    block_shingles: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, as (doc id, item id, containment).

    ``containment`` is the share of the item's distinct shingles that occur
    anywhere in the document. The benchmark is read in blocks of about
    ``block_shingles`` shingles, each sent to all tasks for one pass over the
    documents, so its size has no bound. Benchmark items of equal words are searched
    once. Texts and items without words match nothing. Ids are integers; rows with a
    NULL id are reported with it, and repeated rows once for each.
    """
    words_of = F.lower(F.col(item_text_col))
    items = benchmark.select(F.col(item_col).cast("long").alias("_id"), words_of.alias("_text"))
    once = items.groupBy(F.xxhash64("_text").alias("_key")).agg(F.first("_text").alias("_text"))
    rows = docs.select(F.col(id_col).cast("long").alias("_doc"), F.col(text_col).alias("_text"))
    results, block, size = [], [], 0

    def search() -> DataFrame:
        return rows.mapInArrow(_search(_Items(block, hashes), words, least), "_doc long, _item long, containment double")

    for item in once.toLocalIterator():
        own = shingles([item["_text"]], words)[0]
        if len(own) == 0:
            continue
        if block and size + len(own) > block_shingles:
            results.append(checkpointed(search()))
            block, size = [], 0
        block.append((item["_key"], own))
        size += len(own)
    if block:
        results.append(search())
    if not results:
        results = [rows.where(F.lit(False)).selectExpr("_doc", "_doc as _item", "0D as containment")]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    named = items.select(F.col("_id"), F.xxhash64("_text").alias("_item"))
    return found.join(named, "_item").select(F.col("_doc").alias(id_col), F.col("_id").alias(item_col), "containment")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns. Each is judged by its text, whatever its id."""
    texts = docs.select(F.xxhash64(text_col).alias("_leaky"), text_col)
    leaky = find_leaks(texts, benchmark, **options | {"id_col": "_leaky", "text_col": text_col}).select("_leaky").distinct()
    packed = docs.select(F.struct("*").alias("_doc"))
    return packed.join(leaky, F.xxhash64(F.col("_doc")[text_col]) == F.col("_leaky"), "left_anti").select("_doc.*")
