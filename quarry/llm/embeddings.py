"""Near-duplicate vectors through small-world graphs, one for each shard of a label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.llm.graph_index import SmallWorldGraph
from quarry.session import checkpointed

_AUDITED = 512
_ROUNDING = 1e-4


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """Index one shard: its graph, and its vectors' ids and numbers of copies in the graph's order."""
    rows = rows.sort_values("key")
    graph = SmallWorldGraph(_units(_matrix(rows["vector"])))
    first = rows.iloc[0]
    return pd.DataFrame(
        {
            "space": [first["space"]],
            "shard": [first["shard"]],
            "graph": [graph.to_bytes()],
            "keys": [rows["key"].to_numpy(np.int64)],
            "copies": [rows["copies"].to_numpy(np.int64)],
            "vectors": [_matrix(rows["vector"]).ravel()],
        }
    )


def _connect(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``root``, which names the smallest node that each is connected with, after the links between ``left`` and ``right``."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


class _Shard:
    """One shard's graph, ready to be searched for links."""

    def __init__(self, row: pd.Series, least: float):
        self.graph, self.least = SmallWorldGraph.from_bytes(row["graph"]), least
        self.keys, self.copies = np.asarray(row["keys"]), np.asarray(row["copies"])
        self.nodes = _units(np.asarray(row["vectors"]).reshape(len(self.keys), -1))

    def links(self, keys: np.ndarray, vectors: np.ndarray, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) places of the links found, a batch at a time, none of a vector with itself.

        Single precision is off by far less than the rounding allowed here, so only pairs this close to the bound are measured again.
        """
        for query, node, sims in self.graph.within(vectors, self.least - _ROUNDING, beam):
            good = keys[query] != self.keys[node]
            unsure = np.flatnonzero(good & (sims < self.least + _ROUNDING))
            for at in range(0, len(unsure), 65536):
                some = unsure[at : at + 65536]
                good[some] = np.einsum("ij,ij->i", vectors[query[some]], self.nodes[node[some]]) >= self.least
            yield query[good], node[good]

    def audited_beam(self, keys: np.ndarray, vectors: np.ndarray, recall: float, beam: int) -> int:
        """The first width, doubled from ``beam`` on, that finds a share of ``recall`` of the links of a sample of vectors.

        The sample's links come from comparing it with the whole shard. A vector's match with itself doesn't count, since any search finds it.
        """
        sample = np.argsort(keys)[:_AUDITED]
        keys, vectors = keys[sample], vectors[sample]
        wanted = ((vectors @ self.nodes.T >= self.least) & (keys[:, None] != self.keys)).sum()
        while beam < len(self.keys) and sum(len(q) for q, _ in self.links(keys, vectors, beam)) < recall * wanted:
            beam *= 2
        return beam


def _search(least: float, recall: float, width: int):
    """Search one shard's graph for a block of vectors. Links are counted and merged batch by batch, never stored."""

    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame({"key": [], "links": [], "root": []}, dtype="int64")
        index = _Shard(shard.iloc[0], least)
        mine, vectors = queries["key"].to_numpy(np.int64), _units(_matrix(queries["vector"]))
        names, at = np.unique(np.concatenate([mine, index.keys]), return_inverse=True)
        own, other = at[: len(mine)], at[len(mine) :]
        root, links, used = np.arange(len(names)), np.zeros(len(mine), np.int64), np.zeros(len(names), bool)
        for query, node in index.links(mine, vectors, index.audited_beam(mine, vectors, recall, width)):
            links += np.bincount(query, index.copies[node], len(mine)).astype(np.int64)
            root = _connect(root, own[query], other[node])
            used[other[node]] = True
        found = np.flatnonzero(used)
        return pd.DataFrame(
            {
                "key": np.concatenate([mine, names[found]]),
                "links": np.concatenate([links, np.zeros(len(found), np.int64)]),
                "root": np.concatenate([names[root[own]], names[root[found]]]),
            }
        )

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    least: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    shard_rows: int = 16384,
    recall: float = 0.99,
    beam: int = 64,
) -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    Vectors of one label and length link at a cosine of ``least`` or more, in
    double precision. Equal vectors are indexed once and counted as often as they occur. A label's
    vectors are dealt over shards of about ``shard_rows``; every block of vectors searches every shard. ``component_id``
    is the smallest id reachable by links, and ``kept`` tells if it is the vector's own.

    Vectors without a label, and those that are NULL, empty, zero or hold NULL or
    non-finite parts, link with nothing. Rows that share an id stay separate rows, and an
    empty table gives an empty result. Links may be missed within what ``recall`` allows; none is wrong.
    """
    numbers = F.col(vector_col).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(label_col).isNotNull() & (F.size(numbers) > 0) & sound & F.exists(numbers, lambda x: x != 0)
    marked = vectors.select(
        F.col(id_col).alias("_id"),
        F.when(usable, F.xxhash64(F.col(label_col), F.size(numbers))).alias("space"),
        F.when(usable, F.xxhash64(F.col(label_col), numbers)).alias("key"),
        numbers.alias("vector"),
    )
    once = checkpointed(
        marked.where("key is not null")
        .groupBy("space", "key")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("_id").alias("first"))
    )
    sizes = once.groupBy("space").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = once.join(sizes, "space").withColumn("shard", F.pmod(F.xxhash64("key", F.lit("shard")), F.col("shards")))
    graphs = checkpointed(
        dealt.select("space", "shard", "key", "copies", "vector")
        .groupBy("space", "shard")
        .applyInPandas(
            _build,
            "space long, shard long, graph binary, keys array<long>, copies array<long>, vectors array<double>",
        )
    )
    asked = dealt.select("space", "key", "vector", F.col("shard").alias("block"), "shards").select(
        "space", "key", "vector", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard")
    )
    offered = graphs.join(sizes, "space").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    )
    parts = ["space", "block", "shard"]
    found = checkpointed(
        asked.groupBy(*parts)
        .cogroup(offered.drop("shards").groupBy(*parts))
        .applyInPandas(_search(least, recall, beam), "key long, links long, root long")
    )
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "key", "root").select(F.col("node").alias("key"), "component")
    placed = (
        once.select("key", "copies", "first")
        .join(links, "key")
        .join(groups, "key", "left")
        .withColumn("component", F.coalesce("component", "key"))
    )
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = placed.join(lowest, "component").select("key", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = F.col("key").isNull()
    out = marked.select("_id", "key").join(known, "key", "left")
    return out.select(
        F.col("_id").alias(id_col),
        F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
