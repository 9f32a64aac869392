"""Common ancestors and repeated parts, compared with walks over small trees and with reference SQL."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.operators import hierarchy, hierarchy_sql
from quarry.operators.ancestry import common_ancestors, jump_table
from quarry.operators.repeated_parts import FIELDS, _power, numbered, repeated_parts
from quarry.plans import hierarchy as plans
from quarry.plans.hierarchy import file_chapters
from quarry.sources.tables import CHAPTERS_SCHEMA, TOC_LINES_SCHEMA

from .conftest import duck_rows, rows_of


def walked(parents: dict, a, b) -> tuple:
    chains = []
    for node in (a, b):
        chain = []
        while node in parents and node not in chain:
            chain.append(node)
            node = parents[node]
        chains.append(chain if node is None and chain else None)
    if None in chains:
        return None, None
    common = next((n for n in chains[0] if n in chains[1]), None)
    return common, None if common is None else chains[0].index(common) + chains[1].index(common)


def test_common_ancestors_of_any_pairs(spark):
    rng = random.Random(6)
    parents = {"r0": None, "r1": None, "self": "self", "x": "y", "y": "x", "under": "x"}
    for i in range(70):  # one long chain
        parents[f"c{i}"] = f"c{i - 1}" if i else "r0"
    for i in range(60):
        parents[f"n{i}"] = rng.choice([p for p in parents if p != "self"])
    rows = [(n, "name", 1, p, i) for i, (n, p) in enumerate(parents.items())]
    ids = [*parents, "unknown", None]
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(600)] + [("c69", "r0"), ("c69", "c69"), ("c69", "c69")]
    linked = hierarchy.link(spark.createDataFrame(rows, CHAPTERS_SCHEMA))
    asked = spark.createDataFrame(pairs, "id string, other_id string")
    wanted = [(a, b, *walked(parents, a, b)) for a, b in pairs]
    assert sorted(map(tuple, common_ancestors(linked, asked).collect()), key=str) == sorted(wanted, key=str)
    assert common_ancestors(linked.limit(0), asked.limit(3)).where("common_id is null").count() == 3


BOOKS = {
    "a": ["1;Intro;3;", "2;Part;1;", "3;One;1;2", "4;Two;1;2", "5;Deep;1;4", "6;Single;1;"],
    "b": ["x;Part;9;w", "y;One;7;x", "z;Two;5;x", "v;Deep;1;z", "w;Other;1;"],  # the same part, further down
    "c": ["1;Two;1;", "2;Deep;1;1", "3;Two;1;", "4;Deep;1;3", "5;Single;1;"],  # twice in one file
    "d": ["1;Part;1;", "3;Two;1;1", "5;Deep;1;3", "2;One;1;1", "7;P;1;8", "8;Q;1;7"],  # another order, and a cycle
}


def test_greatest_repeated_parts(spark):
    lines = [(i * 100 + n, f, n, v) for i, (f, book) in enumerate(BOOKS.items()) for n, v in enumerate(book, 1)]
    found = repeated_parts(file_chapters(spark.createDataFrame(lines, TOC_LINES_SCHEMA)))
    assert rows_of(found) == [
        ("a", "2", 4, 2, "a", "2"),
        ("b", "x", 4, 2, "a", "2"),
        ("c", "1", 2, 4, "a", "4"),
        ("c", "3", 2, 4, "a", "4"),
        ("d", "3", 2, 4, "a", "4"),
    ]
    assert repeated_parts(file_chapters(spark.createDataFrame([], TOC_LINES_SCHEMA))).count() == 0


def test_whole_table_matches_reference_sql(spark, sf001):
    assert rows_of(plans.toc_repeated_parts(spark, sf001)) == duck_rows(sf001, hierarchy_sql.TOC_REPEATED_PARTS_SQL)


def test_jumps_leave_out_nodes_that_are_less_deep(spark):
    # One chain of nine nodes beside 50 roots.
    chain = [(f"c{i}", f"c{i - 1}" if i else None) for i in range(9)]
    linked = spark.createDataFrame(chain + [(f"r{i}", None) for i in range(50)], "id string, parent_id string")
    depths = spark.createDataFrame([(f"c{i}", i) for i in range(9)] + [(f"r{i}", 0) for i in range(50)], "id string, depth int")
    jumps = [sorted(map(tuple, jump.collect())) for jump in jump_table(linked, depths)]
    assert jumps == [[(f"c{i}", f"c{i - step}") for i in range(step, 9)] for step in (1, 2, 4, 8)]


def test_childless_nodes_skip_the_pointer_rounds(spark):
    rng = random.Random(3)
    parents = {"r0": None, "alone": None, "x": "y", "y": "x", "under": "x", "deeper": "under"}
    parents |= {f"c{i}": f"c{i - 1}" if i else "r0" for i in range(30)}  # one long chain
    for i in range(200):
        parents[f"n{i}"] = rng.choice(list(parents))
    up = {n: [] for n in parents}
    for node in parents:
        at = node
        while at is not None and at not in up[node]:
            up[node].append(at)
            at = parents[at]
        if at is not None:
            up[node] = None
    rooted = {n: chain for n, chain in up.items() if chain}
    linked = spark.createDataFrame(list(parents.items()), "id string, parent_id string")
    above = {"path": (F.array("id"), lambda upper, own: F.concat(upper, own))}
    below = {"n": (F.lit(1).cast("long"), F.sum), "last": (F.struct("id"), F.max)}
    under = {n: [m for m, chain in rooted.items() if n in chain] for n in rooted}
    wanted = {n: (chain[::-1], len(under[n]), max(under[n])) for n, chain in rooted.items()}
    found = hierarchy.gather(linked, above, below, few_nodes=0).collect()
    assert len(found) == len(wanted) and {r.id: (r.path, r.n, r["last"].id) for r in found} == wanted
    assert {r.id: r.n for r in hierarchy.gather(linked, below=below, few_nodes=0).collect()} == {n: w[1] for n, w in wanted.items()}
    assert {r.id for r in hierarchy.gather(linked, few_nodes=0).collect()} == set(wanted)
    looped = hierarchy._looped(linked, few_nodes=0).collect()
    assert sorted(r.id for r in looped) == sorted(set(parents) - set(wanted))
    start = linked.withColumnRenamed("parent_id", "next")
    assert hierarchy._stripped(start, {}, {}, 0)[0].count() < len(parents) / 3


def test_numbers_keep_the_order_and_parents_of_ids(spark):
    ids = [(f"book{i % 7}", f"c{i}") for i in range(300)]
    rows = [(key, ids[i - 7] if i >= 7 else None, i) for i, key in enumerate(ids)]
    key = "struct<file_name:string,id:string>"
    found = numbered(spark.createDataFrame(rows, f"id {key}, parent_id {key}, ord long")).orderBy("id").collect()
    assert [tuple(r.key) for r in found] == sorted(ids)
    keys = {r.id: tuple(r.key) for r in found}
    assert {tuple(r.key): keys.get(r.parent_id) for r in found} == {k: parent for k, parent, _ in rows}


def test_powers_of_large_exponents(spark):
    exponents = [0, 1, 1023, 1024, 123_456_789, 2**40 - 1]
    rows = spark.createDataFrame([(e,) for e in exponents], "e long")
    for prime, base in FIELDS:
        found = rows.select("e", _power(base, F.col("e"), prime).alias("p")).collect()
        assert {r.e: r.p for r in found} == {e: pow(base, e, prime) for e in exponents}
