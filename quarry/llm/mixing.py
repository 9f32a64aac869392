"""Mix sources to target weights: fixed-length blocks of words drawn into output shards."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.windows import running_total
from quarry.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
_ROWS_PER_RUN = 4096
_SHARDS_AT_ONCE = 65536
_COPIES_AT_ONCE = 65536


def permuted(x: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Image of each ``x`` under a pseudorandom permutation of 0..size-1 that ``key`` selects.

    A four-round Feistel network permutes the next power of four; values that
    leave the range go through it again until they are back.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, limit, key = x.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        h, m, k = half[todo], low[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = out >= limit
    return out.astype(np.int64)


def _permuted_column(x: Column, size: Column, key: Column) -> Column:
    @F.arrow_udf("bigint")
    def permute(x: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permuted(*(c.to_numpy(zero_copy_only=False) for c in (x, size, key))))

    return permute(x, size, key)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source`` and ``source_size``.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    divide ``share`` of all words by them. None gets more than ``most`` times
    its size: what is over goes to the others by weight. In the end the
    sources with the least room per weight are full, and the rest have one
    common rate of words per weight, which the running sums give at once.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    room = sizes.withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn(
        "cap", F.col("source_size") * F.lit(float(most))
    )
    full_first = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before, everything = full_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    rate = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    )
    # The first source with room to spare sets the rate for all that follow.
    open_rate = F.min(F.when(F.col("rate") * F.col("w") < F.col("cap"), F.struct("at", "rate"))).over(everything)
    ranked = room.withColumn("rate", rate).withColumn("at", F.row_number().over(full_first))
    rated = ranked.withColumn("open", open_rate)
    target = F.when(F.col("at") < F.coalesce("open.at", F.lit(2**31 - 1)), F.col("cap")).otherwise(
        F.col("open.rate") * F.col("w")
    )
    return rated.withColumn("target", target).drop("w", "cap", "rate", "at", "open")


def _shard_counts(seed: int, shards: int):
    """For each source, a multinomial draw that deals its slots over the output shards. Other columns are kept."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, slots, *facts in batch.itertuples(index=False, name=None):
                rng = np.random.default_rng([seed, int(key) & (2**63 - 1)])
                left, first = int(slots), 0
                for at in range(0, shards, _SHARDS_AT_ONCE):
                    n = min(_SHARDS_AT_ONCE, shards - at)
                    part = left if at + n == shards else int(rng.binomial(left, n / (shards - at)))
                    counts = rng.multinomial(part, np.full(n, 1 / n))
                    starts = first + np.cumsum(counts) - counts
                    used = np.flatnonzero(counts)
                    left, first = left - part, first + part
                    yield pd.DataFrame(
                        {"_source": key, "shard": at + used, "first": starts[used], "n": counts[used]}
                        | dict(zip(batch.columns[2:], facts))
                    ).astype("int64")

    return deal


def _each_copy(rows: DataFrame) -> DataFrame:
    """One row for each of the ``copies`` of a row, numbered by ``copy``. No array of numbers holds more than a fixed count."""
    last, step = F.col("copies") - 1, F.lit(_COPIES_AT_ONCE).cast("long")
    some = rows.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), last, step)))
    return some.withColumn("copy", F.explode(F.sequence("_from", F.least(F.col("_from") + step - 1, last)))).drop("_from")


class Mix:
    """One mix of a document table; all its results follow from the rows and the parameters.

    Words are runs of anything but ASCII white space. Within a source,
    documents lie end to end in a hashed order and are cut into blocks of
    ``block_words`` words; the words left over are a shorter block. A source's target, rounded to words, decides how many
    block slots it has in the output; a multinomial draw deals them over output shards of
    about ``shard_blocks`` blocks. Slot i takes the block that a pseudorandom permutation of the source's
    block numbers assigns to i, a new one for each pass; the shorter block ends every pass, and the last slot takes only
    the words still wanted. So a source gives its target to the word, and no word is taken more than ``most`` times, rounded up.

    NULL texts have no words and are never taken. A NULL source is a source.
    Repeated rows are laid out and drawn one by one. An empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[float, ...] = (5, 2, 1),
        share: float = 1.5,
        most: float = 2.0,
        block_words: int = 128,
        shard_blocks: int = 4096,
        seed: int = 0,
        id_col: str = "doc_id",
        source_col: str = "source",
        text_col: str = "text",
    ):
        self.docs, self.text_col = docs, text_col
        self._block = block_words
        id_, source, text = (F.col(c) for c in (id_col, source_col, text_col))
        # Spark can't hash maps and variants.
        hashable = [F.col(f"`{f.name}`") for f in docs.schema if not re.search("map<|variant", f.dataType.simpleString())]
        self._row = F.xxhash64(*hashable, *[c.isNull() for c in hashable])
        rows = docs.select(
            id_.alias("_id"),
            source.alias("source"),
            F.xxhash64(source, source.isNull()).alias("_source"),
            self._row.alias("_row"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        self.rows = checkpointed(
            rows.groupBy("_source", "_row", "source", "_id", "size").agg(F.count("*").alias("copies"))
        )
        sizes = self.rows.groupBy("_source").agg(
            F.min("source").alias("source"), F.sum(F.col("size") * F.col("copies")).alias("source_size")
        )
        size, wanted = F.col("source_size"), F.round("target").cast("long")
        passes = F.when(size > 0, F.floor(wanted / size)).otherwise(0)
        self.sources = checkpointed(
            source_targets(sizes, weights, share, most)
            .withColumn("wanted", wanted)
            .withColumn("blocks", F.ceil(size / block_words))
            .withColumn("slots", passes * F.col("blocks") + F.ceil((F.col("wanted") - passes * size) / block_words))
        )
        count, slots = self.rows.count(), self.sources.agg(F.sum("slots")).first()[0] or 0
        run_bits = 63 - math.ceil(math.log2(max(1, count / _ROWS_PER_RUN)))
        laid = running_total(
            self.rows.where("size > 0")
            .select("_source", "_row", "size", "copies", (F.col("size") * F.col("copies")).alias("words"))
            .withColumn("_at", F.shiftrightunsigned("_row", 1)),
            ["_source"],
            ["_at", "_row"],
            ["words"],
            ["end"],
            block_bits=run_bits,
        )
        start = F.col("end") - F.col("words") + F.col("copy") * F.col("size")
        self._laid = _each_copy(laid).select("_source", "_row", "copy", "size", start.alias("start"))
        facts = ["source_size", "wanted", "blocks"]
        dealt = self.sources.where("slots > 0").select("_source", "slots", *facts).mapInPandas(
            _shard_counts(seed, max(1, math.ceil(slots / shard_blocks))),
            ", ".join(f"{c} long" for c in ["_source", "shard", "first", "n", *facts]),
        )
        # The slots grow with the corpus, though they come from few rows: they are made in all tasks, and never broadcast.
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slot = dealt.repartition(tasks, "_source", "shard").select(
            "_source", "shard", *facts, F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("slot")
        )
        turn, place = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
        full = F.floor(F.col("source_size") / block_words)
        some = F.greatest(full, F.lit(1))
        key = F.xxhash64("_source", turn, F.lit(seed))
        drawn = _permuted_column(place % some, some, F.shiftrightunsigned(key, 1))
        self._slots = slot.select(
            "_source",
            "shard",
            "slot",
            turn.alias("turn"),
            F.when(place < full, drawn).otherwise(full).alias("block"),
            (F.col("wanted") - turn * F.col("source_size") - place * block_words).alias("most"),
        )

    def pieces(self) -> DataFrame:
        """The mix itself: a row per block and document in it.

        Columns: shard, slot, turn, _source, block, _row and copy of the document, first_word, words.
        """
        size, start = F.col("size"), F.col("start")
        last = F.floor((start + size - 1) / self._block)
        cut = self._laid.withColumn("block", F.explode(F.sequence(F.floor(start / self._block), last)))
        begin = F.greatest(F.lit(0), F.col("block") * self._block - start)
        end = F.least(size, (F.col("block") + 1) * self._block - start)
        offset = start + begin - F.col("block") * self._block
        blocks = cut.select(
            "_source", "block", "_row", "copy", begin.alias("first_word"), (end - begin).alias("words"), offset.alias("offset")
        )
        # Both sides grow with the corpus; their sizes can't be told beforehand, so neither may be broadcast.
        both = self._slots.hint("merge").join(blocks, ["_source", "block"]).where("offset < most")
        return both.withColumn("words", F.least("words", F.col("most") - F.col("offset"))).drop("offset", "most")

    def taken(self) -> DataFrame:
        """One row per document: (_id, size, source_size, target, taken), the words that the mix takes of it."""
        drawn = self.pieces().groupBy("_source", "_row", "copy").agg(F.sum("words").alias("taken"))
        return (
            _each_copy(self.rows)
            .join(drawn, ["_source", "_row", "copy"], "left")
            .join(self.sources.select("_source", "source_size", "target"), "_source")
            .select("_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
        )

    def texts(self) -> DataFrame:
        """The mix as documents with all their columns: a row per document and pass, with the words taken in it.

        Words keep the white space that follows them. A document taken whole keeps its text as it is.
        """
        parts = F.sort_array(F.collect_list(F.struct("first_word", "words")))
        drawn = self.pieces().groupBy("_row", "copy", "turn").agg(parts.alias("_parts"), F.sum("words").alias("_taken"))
        own = F.col("_doc")[self.text_col]
        words = F.regexp_extract_all(own, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
        # Rows alike in all columns stand for each other.
        once = self.docs.select(F.struct("*").alias("_doc"), self._row.alias("_row")).dropDuplicates(["_row"])
        some = F.aggregate(
            F.transform("_parts", lambda p: F.array_join(F.slice("_words", p.first_word + 1, p.words), "")),
            F.lit(""),
            lambda a, b: F.concat(a, b),
        )
        text = F.when(F.size("_words") == F.col("_taken"), own).otherwise(some)
        rows = once.join(drawn, "_row").withColumn("_words", words)
        return rows.select(*[text.alias(c) if c == self.text_col else F.col("_doc")[c].alias(c) for c in self.docs.columns])
