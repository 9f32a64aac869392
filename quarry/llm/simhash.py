"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.session import checkpointed

BITS = 64
_SEED = 42
_ROWS_PER_COUNT = 65536


def fingerprint_of(data: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of UTF-8 text as a signed integer; 0 if it has no words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    every run of ``shingle_words`` words counts as often as it occurs. A bit is
    set if more than half of the shingles' hashes have it.
    """
    words = data.lower().split() if data else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], _SEED) for s, e in zip(starts, ends[width - 1 :].tolist())),
        np.uint64,
        len(starts),
    )
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _ROWS_PER_COUNT):
        block = hashes[at : at + _ROWS_PER_COUNT].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    """Column of SimHash fingerprints (bigint) of a text column; NULL text gives 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        data = texts.cast(pa.large_binary())
        return pa.array((fingerprint_of(x.as_py(), shingle_words) for x in data), pa.int64())

    return simhash(text)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(shift, width) of so many segments that one of them differs in at most one bit."""
    n = max_distance // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of ``fingerprint`` at most ``max_distance`` bits apart.

    Every fingerprint is filed under the value of each segment. It then looks
    up, for each segment, that value and all values one bit away, which by the
    pigeonhole rule reaches every partner; the full distance is checked on each hit.
    """
    parts = _segments(max_distance)
    value = "fingerprint"

    def part(shift: int, width: int) -> Column:
        return F.shiftrightunsigned(value, shift).bitwiseAND((1 << width) - 1 if width < BITS else -1)

    filed = prints.select(
        F.col(value).alias("b"),
        F.posexplode(F.array(*[part(*p) for p in parts])).alias("segment", "key"),
    )
    def ball(shift: int, width: int) -> Column:
        flips = [0, *[1 << i for i in range(min(width, 63))], *[-(1 << 63)] * (width == BITS)]
        return F.transform(
            F.array(*[F.lit(x).cast("bigint") for x in flips]), lambda flip: part(shift, width).bitwiseXOR(flip)
        )

    asked = prints.select(F.col(value).alias("a"), F.posexplode(F.array(*[ball(*p) for p in parts])).alias("segment", "keys")).select(
        "a", "segment", F.explode("keys").alias("key")
    )
    return (
        asked.join(filed, ["segment", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (bigint) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest id reachable by links. Equal
    fingerprints are one node, so large groups of copies cost one lookup.
    Texts that are NULL, empty or blank have fingerprint 0 and link like any
    other. Repeated rows stay repeated; a NULL id is kept but never the
    smallest, so a group with no other id has a NULL ``component_id``. Other columns of
    ``docs`` are not read.
    """
    marked = checkpointed(
        docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    )
    prints = marked.groupBy("fingerprint").agg(F.min("_id").alias("first"))
    links = close_fingerprints(prints.select("fingerprint"), max_distance)
    found = connected_components(links, "a", "b")
    grouped = prints.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """The documents left when one of each near-duplicate group stays: the one with the smallest id.

    All columns are kept. Groups in which every id is NULL keep one row each.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    kept = (
        groups.where(F.col(id_col).eqNullSafe(F.col("component_id")))
        .select(F.col(id_col).alias("_kept"), F.col("fingerprint").alias("_print"))
        .distinct()
    )
    own = fingerprint(F.col(text_col), shingle_words)
    rows = docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_id"), own.alias("_own"))
    same = F.col("_id").eqNullSafe(F.col("_kept")) & (F.col("_own") == F.col("_print"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_id", "_own"]).select("_doc.*")
