"""Place rows on named shards through a lookup table that the shards fill by turns."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_table(shards: list[str], size: int = 65537) -> list[int]:
    """For each slot of a table of prime ``size``, the number of the shard that owns it.

    Every shard ranks all slots by a permutation made from its name, and the
    shards in turn claim their best free slot. Shares differ by one slot at
    most, and a changed list of shards moves few slots besides those it must.
    Raises ``ValueError`` for an empty or repeating list, a size below the number of shards or one that isn't prime.
    """
    if not shards or len(set(shards)) < len(shards) or size < len(shards):
        raise ValueError("shards must be distinct names, one at least and no more than slots")
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table's size must be prime, not {size}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    free = size
    while free:
        for shard in range(min(len(shards), free)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            owner[place[shard]] = shard
            free -= 1
    return owner


def with_shard(
    docs: DataFrame,
    shards: list[str],
    size: int = 65537,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_col: str = "shard",
) -> DataFrame:
    """All rows and columns of ``docs`` plus ``shard_col``, the name of the row's shard.

    The slot is a hash of the id, so a document keeps its shard whatever else
    is in the table. Rows without an id go by their text. The lookup table has ``size``
    entries and is broadcast. A column that is already called ``shard_col`` is replaced.
    """
    rows = docs.drop(shard_col)
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*[F.lit(name) for name in shards])
    slots = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("_slot", "_owner"))
    table = slots.select("_slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias(shard_col))
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col))).otherwise(F.xxhash64(F.col(text_col)))
    placed = rows.select(F.struct("*").alias("_doc"), F.pmod(key, F.lit(size)).cast("int").alias("_slot"))
    return placed.join(F.broadcast(table), "_slot").select("_doc.*", shard_col)


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000, shard_col: str = "shard") -> None:
    """Write one folder per shard, in files of at most ``rows_per_file`` rows.

    Tasks write what they hold, without a shuffle, so a large shard is never gathered in one task.
    """
    placed.write.partitionBy(shard_col).option("maxRecordsPerFile", rows_per_file).parquet(path)
