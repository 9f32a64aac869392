"""Align the tokens that two tokenizers cut the same text into, by the bytes they cover."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.portions import portions
from quarry.session import scratch_path

ALIGNED = (
    "struct<n_a:int,n_b:int,n_groups:int,groups:string,"
    "link_a:array<int>,link_b:array<int>,link_n:array<int>>"
)
#: How byte-level vocabularies split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary (``.json``). It sees a space before the text."""

    def __init__(self, data: bytes):
        file = json.loads(data)
        special = {token["content"] for token in file["added_tokens"]}
        letters = _byte_of_letter()
        vocab = {token: i for token, i in file["model"]["vocab"].items() if token not in special}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items()}
        self._encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A SentencePiece vocabulary (``.model``). It adds a space before the text by itself."""

    def __init__(self, data: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.pieces = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _loaded(kind: type, data: bytes) -> BytePairs | Pieces:
    """Tokenizers are built once for each worker process."""
    return kind(data)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's contents, which travel to the tasks with the job."""

    kind: type
    data: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        kinds = {".json": BytePairs, ".model": Pieces}
        with open(path, "rb") as file:
            return cls(kinds[os.path.splitext(path)[1]], file.read())

    @property
    def tokenizer(self) -> BytePairs | Pieces:
        return _loaded(self.kind, self.data)


@dataclass(frozen=True)
class _Side:
    """One tokenizer's tokens of several texts, in one row of bytes."""

    ids: np.ndarray
    lengths: np.ndarray

    @cached_property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.lengths)

    @cached_property
    def starts(self) -> np.ndarray:
        return self.ends - self.lengths


def _group_ends(a: _Side, b: _Side) -> np.ndarray:
    """Byte offsets where groups end: sorted by start, a token that starts at or after all earlier ends opens one."""
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    return reach[np.append(starts[order][1:] >= reach[:-1], True)] if len(order) else reach


def _links(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Places (in a, in b) of tokens that overlap and end together."""
    first = np.searchsorted(b.ends, a.starts, side="right")
    over = np.searchsorted(b.starts, a.ends, side="left") - first
    in_a = np.repeat(np.arange(len(over)), over)
    in_b = np.repeat(first - (np.cumsum(over) - over), over) + np.arange(len(in_a))
    together = a.ends[in_a] == b.ends[in_b]
    return in_a[together], in_b[together]


def _lists(values: pa.Array, cuts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, cuts).astype(np.int32)), values)


def _written(a: _Side, b: _Side, cuts: np.ndarray, group_ends: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    a_ids, b_ids = (
        pc.binary_join(_lists(pa.array(side.ids).cast(pa.string()), np.searchsorted(side.ends, cuts, side="right")), ",")
        for side in (a, b)
    )
    return pc.binary_join(_lists(pc.binary_join_element_wise(a_ids, b_ids, "|"), group_ends), ";")


def _tokens(texts: list[str | None], tokenizers: tuple) -> tuple[list[list[list[int]]], np.ndarray]:
    """Token ids of each text by each tokenizer, and the texts' sizes in bytes with a space before them.

    Texts that are empty, or that the tokens of either side don't spell byte by byte, have none.
    """
    whole = [(" " + t).encode() if t else b"" for t in texts]
    sides = [t.encode([text or "" for text in texts]) for t in tokenizers]
    for i, data in enumerate(whole):
        if not data or any(b"".join(map(t.pieces.__getitem__, side[i])) != data for t, side in zip(tokenizers, sides)):
            whole[i] = b""
            for side in sides:
                side[i] = []
    return sides, np.array([len(data) for data in whole], np.int64)


def _align(texts: pa.Array, tokenizers: tuple) -> pa.StructArray:
    tokens, sizes = _tokens(texts.to_pylist(), tokenizers)
    text_ends = np.cumsum(sizes)
    sides, counts = [], []
    for tokenizer, lists in zip(tokenizers, tokens):
        ids = np.fromiter(chain.from_iterable(lists), np.int64)
        sides.append(_Side(ids, np.array([len(p) for p in tokenizer.pieces])[ids]))
        counts.append(np.array([len(ids) for ids in lists], np.int32))
    a, b = sides
    cuts = _group_ends(a, b)
    group_ends = np.searchsorted(cuts, text_ends, side="right")
    n_groups = np.diff(group_ends, prepend=0).astype(np.int32)

    in_a, in_b = _links(a, b)
    text_no = np.searchsorted(text_ends, a.ends[in_a], side="left")
    n_a, n_b = (len(t.pieces) for t in tokenizers)
    keys, times = np.unique((text_no * n_a + a.ids[in_a]) * n_b + b.ids[in_b], return_counts=True)
    key_ends = np.searchsorted(keys, np.arange(1, len(texts) + 1) * n_a * n_b)
    links = [_lists(pa.array(c.astype(np.int32)), key_ends) for c in (keys // n_b % n_a, keys % n_b, times)]
    names = ["n_a", "n_b", "n_groups", "groups", "link_a", "link_b", "link_n"]
    return pa.StructArray.from_arrays([*map(pa.array, [*counts, n_groups]), _written(a, b, cuts, group_ends), *links], names)


def aligned_tokens(text: str | Column, a: TokenizerFile, b: TokenizerFile, portion: int = 1_000_000) -> Column:
    """Column (n_a, n_b, n_groups, groups, link_a, link_b, link_n) for a text column.

    ``n_a`` and ``n_b`` count each tokenizer's tokens. ``groups`` writes down the ids of the
    shortest stretches of tokens that cover the same bytes, as in ``a1,a2|b1;a3|b2,b3``. Tokens that end together are linked: the text links ``link_a[i]``
    to ``link_b[i]`` ``link_n[i]`` times. Special tokens' names are plain text.
    NULL and empty texts, and texts that a tokenizer doesn't give back byte by byte, have no tokens.
    """

    @F.arrow_udf(ALIGNED)
    def align(texts: pa.Array) -> pa.Array:
        tokenizers = (a.tokenizer, b.tokenizer)
        return pa.concat_arrays([_align(part, tokenizers) for part in portions(texts, portion)])

    return align(text)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links two token ids: (a, b, count, is_best), from rows with ``aligned_tokens``'s columns.

    ``is_best`` marks the ids ``a`` that ``b`` is most often linked to, ties
    included: a dictionary from one vocabulary to the other.
    """
    each = aligned.select(F.inline(F.arrays_zip("link_a", "link_b", "link_n")))
    counts = each.groupBy(F.col("link_a").alias("a"), F.col("link_b").alias("b")).agg(F.sum("link_n").alias("count"))
    # A window holds at most one row for each id of the other vocabulary.
    top = F.max("count").over(Window.partitionBy("b"))
    return counts.withColumn("is_best", F.col("count") == top)


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Add to each row how well the corpus supports its links: (n_links, n_best, count_sum).

    ``n_best`` counts links to a most frequent partner, ``count_sum`` adds up
    the corpus's counts of all links. Rows without links have zeros. ``aligned`` is written once to
    the session's shared folder, and so are the counts, so that Spark knows their size when it picks the join.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned")
    aligned.withColumn("_link_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    count_path = scratch_path(spark, "link-counts")
    link_counts(stored).write.parquet(count_path)
    links = stored.select("_link_row", F.inline(F.arrays_zip("link_a", "link_b", "link_n")))
    counts = spark.read.parquet(count_path)
    n = F.col("link_n").cast("long")
    support = (
        links.join(counts, (F.col("link_a") == F.col("a")) & (F.col("link_b") == F.col("b")))
        .groupBy("_link_row")
        .agg(
            F.sum(n).alias("n_links"),
            F.sum(F.when(F.col("is_best"), n).otherwise(0)).alias("n_best"),
            F.sum(n * F.col("count")).alias("count_sum"),
        )
    )
    return stored.join(support, "_link_row", "left").drop("_link_row").fillna(0, ["n_links", "n_best", "count_sum"])
