"""Near-duplicate operators against brute force on small made-up rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import xxhash

from quarry.llm import embeddings, lines, simhash
from quarry.llm.graph_index import SmallWorldGraph
from quarry.operators.components import connected_components


def _groups(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return [find(i) for i in range(n)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(70)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(71), 0), **dict.fromkeys(range(100, 160), 100)}


def _print(text):
    """SimHash by its definition, one bit at a time."""
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lower.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rng = random.Random(4)
    words = ["Été", "the", "A", "fox", "runs", "over", "ice", "\x85x"]
    base = [" ".join(rng.choice(words) for _ in range(90)) for _ in range(12)]
    texts = [None, "", " \n", "one", "One\ttwo"] + base + base[:4]
    for text in base * 4:
        cut = text.split(" ")
        cut[rng.randrange(len(cut))] = rng.choice(words)
        texts.append("  ".join(cut))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [_print(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    groups = _groups(len(texts), near)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], groups[i]) for i in range(len(texts))}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_close_fingerprint_is_found(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:30]:
        for n in (1, 2, 3, 4):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = sorted({v - 2**64 if v >> 63 else v for v in values})
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for most in (1, 3, 4):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most}
        assert {tuple(r) for r in simhash.close_fingerprints(table, most).collect()} == want


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_repeated_lines(spark):
    rng = random.Random(1)
    base = [[rng.choice("abcdef") for _ in range(rng.choice([3, 4, 5]))] for _ in range(12)]
    docs = []
    for d in range(50):
        rows = []
        for _ in range(3):
            words = list(rng.choice(base))
            change = rng.random()
            if change < 0.3:
                words[rng.randrange(len(words))] = "z" + rng.choice("123")
            elif change < 0.5:
                words.insert(rng.randrange(len(words) + 1), "q")
            elif change < 0.7:
                words.pop(rng.randrange(len(words)))
            rows.append(" ".join(words))
        docs.append((d, "\n".join(rows)))
    docs += [(None, None), (100, ""), (101, " \n")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    places = [(d, i, line.split(" ")) for d, t in docs if t for i, line in enumerate(t.split("\n"))]
    places = [p for p in places if any(p[2])]
    assert any(len(p[2]) < 3 for p in places)
    want = set()
    for d, i, words in places:
        first = min((a, b) for a, b, c in places if c == words)
        near = [(a, b) for a, b, c in places if (a, b) < first and min(len(c), len(words)) >= 3 and _one_edit(c, words)]
        if near:
            want.add((d, i, *min(near), 1))
        elif first < (d, i):
            want.add((d, i, *first, 0))
    found = lines.repeated_lines(table, min_words=3)
    assert {tuple(r) for r in found.collect()} == want
    left = {r.doc_id: r.text for r in lines.without_lines(table, found).collect()}
    gone = {(d, i) for d, i, *_ in want}
    assert left == {
        d: t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in docs
    }


def test_repeated_lines_that_are_short_or_have_no_spaces(spark):
    long = "a\tb\tc\td\te\tf\tg\th"
    docs = [
        (1, "All rights reserved.\n\n" + long + "\n今日は天気がとても良い"),
        (2, "\n \t\nAll rights reserved.\n" + long.replace("c", "x") + "\nAll rights waived."),
        (3, "今日は天気がとても悪い\n" + long + "\n\r\n\r"),
    ]
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(2, 2, 1, 0, 0), (2, 3, 1, 2, 1), (3, 0, 1, 3, 1), (3, 1, 1, 2, 0)}


def test_near_duplicate_vectors_with_one_and_many_shards(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(30, 8))
    rows = [(i, (base[rng.integers(30)] + rng.normal(size=8) * 0.15).tolist(), int(rng.integers(3))) for i in range(300)]
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(5)]
    odd = [(None, 1), ([0.0] * 8, 1), ([float("nan")] * 8, 1), ([1.0, None], 1), ([1.0] * 8, None), ([], 1)]
    rows += [(2000 + i, v, label) for i, (v, label) in enumerate(odd)]
    sound = [i for i, (_, v, label) in enumerate(rows) if i < 305]
    units = np.array([rows[i][1] for i in sound])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([rows[i][2] for i in sound])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    groups = _groups(len(rows), np.argwhere(near).tolist())
    want = {r[0]: (int(near[i].sum()) if i < 305 else 0, rows[groups[i]][0]) for i, r in enumerate(rows)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for shard_rows in (16384, 40):
        found = embeddings.near_duplicate_vectors(table, shard_rows=shard_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def _one_shard(units):
    rows = pd.DataFrame({"key": np.arange(len(units)), "vector": list(units), "copies": 1, "space": 0, "shard": 0})
    return rows, embeddings._build(rows)


def test_a_search_that_finds_only_the_vector_itself_is_widened(monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    rows, index = _one_shard(np.concatenate([base, base + rng.normal(size=base.shape) * 0.02]))
    widths = []
    search = SmallWorldGraph.within

    def blind(graph, queries, least, width):
        widths.append(width)
        for query, node, sims in search(graph, queries, least, width):
            itself = (sims > 1 - 1e-6) | (width >= len(graph.vectors))
            yield query[itself], node[itself], sims[itself]

    monkeypatch.setattr(SmallWorldGraph, "within", blind)
    found = embeddings._search(0.93, 0.99, 64)(rows, index)
    assert widths == [64, 128, 256, 512]
    assert found["links"][:300].tolist() == [1] * 300


def test_a_large_group_of_near_copies_is_linked_without_storing_pairs():
    rng = np.random.default_rng(2)
    group = rng.normal(size=16) + rng.normal(size=(6000, 16)) * 0.01
    rows, index = _one_shard(np.concatenate([group, rng.normal(size=(500, 16))]))
    tracemalloc.start()
    found = embeddings._search(0.93, 0.99, 64)(rows, index)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found["links"][:6000] >= 5999).all() and (found["root"][:6000] == 0).all()
    assert peak < 500e6  # 36 million pairs would take more
