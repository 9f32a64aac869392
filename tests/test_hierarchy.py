"""Hierarchy operators and table-of-contents ingest on small made-up trees."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import hierarchy as H
from quarry.operators import hierarchy_sql, toc
from quarry.plans import hierarchy as plans
from quarry.sources.tables import CHAPTERS_SCHEMA, TOC_LINES_SCHEMA

from .conftest import duck_rows, duck_rows_of_frames, rows_of


@pytest.fixture(scope="module")
def chapters(spark):
    rows = [
        ("a", "Intro", 5, None, 0),
        ("b", "Appendix A", 3, "a", 1),
        ("c", "Body", 7, "a", 2),
        ("d", "Deep", 2, "c", 3),
        ("e", "Leaf", 4, "b", 4),
        ("f", "Forward", 1, "g", 5),  # parent listed later
        ("g", "Later", 6, "", 6),  # empty parent: a root
        ("h", "Orphan", 2, "zz", 7),  # unknown parent: a root
        ("i", "Self", 1, "i", 8),  # self-parent cycle
        ("j", "Pair1", 1, "k", 9),
        ("k", "Pair2", 1, "j", 10),
        ("l", "UnderCycle", 1, "j", 11),
        ("b", "Repeat", 9, "c", 12),  # repeated id: ignored
        ("m", "Case", 1, "A", 13),  # parent differs only in case: a root
    ]
    return spark.createDataFrame(rows, CHAPTERS_SCHEMA)


@pytest.fixture(scope="module")
def forest(chapters):
    return H.forest(chapters).cache()


def test_link_and_duplicates(chapters):
    linked = {r.id: r for r in H.link(chapters).collect()}
    assert linked["b"].name == "Appendix A" and linked["b"].parent_id == "a"
    assert linked["f"].parent_id == "g"
    assert linked["g"].parent_id is None and linked["h"].parent_id is None
    assert linked["m"].parent_id is None
    dup = H.duplicates(chapters).collect()
    assert [(r.id, r.occurrences, r.first_ord) for r in dup] == [("b", 2, 1)]


def test_paths_and_cycles(chapters, forest):
    paths = {r.id: (r.root_id, r.depth, list(r.path)) for r in H.paths(H.link(chapters)).collect()}
    assert paths["d"] == ("a", 2, ["a", "c", "d"])
    assert paths["f"] == ("g", 1, ["g", "f"])
    assert set(paths) == set("abcdefghm") == {r.id for r in forest.collect()}
    assert {r.id: r.on_cycle for r in H.cycles(H.link(chapters)).collect()} == {"i": True, "j": True, "k": True, "l": False}


def test_closure_size_equals_sum_of_depths(forest):
    paths = H.paths(forest)
    assert H.closure(paths).count() == paths.agg(F.sum(F.col("depth") + 1)).first()[0]


def test_ancestors_and_descendants(forest):
    anc = {(r.id, r.ancestor_id): (r.distance, r.n) for r in H.ancestors(forest, 1).collect()}
    assert anc == {("b", "a"): (1, 1), ("c", "a"): (1, 1), ("d", "c"): (1, 1), ("e", "b"): (1, 1), ("f", "g"): (1, 1)}
    desc = {(r.id, r.descendant_id): (r.distance, r.n) for r in H.descendants(forest, 2).collect() if r.id == "a"}
    assert desc == {("a", "b"): (1, 4), ("a", "c"): (1, 4), ("a", "d"): (2, 4), ("a", "e"): (2, 4)}
    # as coded: only descendants of depth <= 1 count, so nothing below b or c
    coded = {(r.id, r.descendant_id) for r in H.descendants(forest, 1, as_coded=True).collect()}
    assert coded == {("a", "b"), ("a", "c"), ("g", "f")}
    with pytest.raises(ValueError):
        H.ancestors(forest, 0)


def test_totals_and_extremes(forest):
    totals = {r.id: r.total_length for r in H.total_length(forest).collect()}
    assert totals["a"] == 5 + 3 + 7 + 2 + 4
    roots = forest.where("parent_id is null").select("id").collect()
    assert sum(totals[r.id] for r in roots) == forest.agg(F.sum("length")).first()[0]
    longest = {r.id: (r.longest_id, r.length, r.is_self) for r in H.extreme_in_subtree(forest, True).collect()}
    assert longest["a"] == ("c", 7, False) and longest["e"] == ("e", 4, True)
    shortest = {r.id: r.shortest_id for r in H.extreme_in_subtree(forest, False).collect()}
    assert shortest["a"] == "d"


def test_contents_outline(forest):
    out = [(r.position, r.line) for r in H.contents(forest).orderBy("position").collect()]
    assert out == [
        (1, "- 1. Intro ( 5 )"),
        (2, "-   1. Appendix A ( 3 )"),
        (3, "-     1. Leaf ( 4 )"),
        (4, "-   2. Body ( 7 )"),
        (5, "-     1. Deep ( 2 )"),
        (6, "- 2. Later ( 6 )"),
        (7, "-   1. Forward ( 1 )"),
        (8, "- 3. Orphan ( 2 )"),
        (9, "- 4. Case ( 1 )"),
    ]


def test_close_and_open(forest):
    targets = H.targets_by_name_prefix(forest, "Appendix")
    once = H.close(forest, targets)
    closed = {r.id: r.is_open for r in once.collect()}
    assert closed["b"] is False and closed["e"] is False and closed["a"] is True
    assert rows_of(H.close(forest, targets, state=once)) == rows_of(once)
    opened = {r.id: r.is_open for r in H.open_nodes(forest, targets).collect()}
    assert opened["b"] is True and opened["e"] is True and opened["a"] is False
    # opening the targets after closing them reopens them and their leaf children
    again = {r.id: r.is_open for r in H.open_nodes(forest, targets, state=once).collect()}
    assert again["b"] is True and again["e"] is True and again["a"] is True


def test_ingest_fail_mode_names_first_bad_line(spark):
    lines = spark.createDataFrame(
        [(1, "book", 1, "1;Top;1;"), (2, "book", 2, "2;Bad;x;1"), (3, "book", 3, "3;;1;1")],
        TOC_LINES_SCHEMA,
    )
    with pytest.raises(toc.BadLineError, match="book:2"):
        toc.ingest(lines, mode="fail")
    assert toc.ingest(lines.where("line_no = 1"), mode="fail").count() == 1


def test_siblings(forest):
    sib = {(r.id, r.sibling_id): (r.sibling_ord, r.n) for r in H.siblings(forest).collect()}
    assert sib == {("b", "c"): (2, 1), ("c", "b"): (1, 1)}


def test_running_total_spans_blocks(spark):
    from quarry.operators.windows import running_total

    df = spark.createDataFrame([("g", i * 3, 1) for i in range(50)], "grp string, pos long, v int")
    out = running_total(df, ["grp"], ["pos"], ["v"], ["total"], block_bits=3)
    got = sorted((r.pos, r.total) for r in out.collect())
    assert got == [(i * 3, i + 1) for i in range(50)]


def test_toc_ingest_rules(spark):
    values = [
        "1;Top;10;",
        "# a comment",
        "",
        '2;"Mid; part";3;1',
        "3;Bad length;abc;1",
        "4;Minus one;-1;1",
        "5;Signed;+7 pages;1",
        "6;Too;many;fields;here",
        "  ;Blank id;1;",
        "7;Overflow;99999999999;",
        "8;Unclosed \"quote;1;1",
        "\r",
        "1;Again;5;",
        "9;Forward;2;10",
        "10;Later;2;",
    ]
    lines = spark.createDataFrame(
        [(i, "book", i + 1, v) for i, v in enumerate(values)], TOC_LINES_SCHEMA
    )
    acc = {r.line_no: (r.id, r.name, r.length, r.parent_id) for r in toc.ingest(lines).collect()}
    assert acc[1] == ("1", "Top", 10, None)
    assert acc[4] == ("2", "Mid; part", 3, "1")
    assert acc[7] == ("5", "Signed", 7, "1")
    rej = {r.line_no: r.reason for r in toc.rejects(lines).collect()}
    assert set(rej) == {5, 6, 8, 9, 10, 11, 12}
    assert rej[6] == "length is -1" and rej[9] == "empty id" and rej[12] == "expected 4 fields"
    table = {r.id: (r.parent_id, r.ord) for r in toc.chapter_table(toc.ingest(lines)).collect()}
    assert table["1"] == (None, 1) and table["9"] == ("10", 14)
    pdf = lines.toPandas()
    assert rows_of(toc.ingest(lines)) == duck_rows_of_frames({"toc_lines": pdf}, hierarchy_sql.TREE_INGEST_SQL)


NAMES = [
    "tree_duplicates", "tree_link", "tree_lookup", "tree_ids", "tree_open_all", "tree_cycles",
    "tree_paths", "tree_closure", "tree_ancestors", "tree_descendants", "tree_descendants_as_coded",
    "tree_total_length", "tree_longest", "tree_shortest", "tree_siblings", "tree_contents", "tree_contents_closed",
    "tree_contents_state", "tree_contents_overview", "tree_chapter_report", "tree_close", "tree_open", "tree_ingest", "tree_rejects",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(getattr(plans, name)(spark, sf001))
    assert got == duck_rows(sf001, getattr(hierarchy_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["tree_paths", "tree_contents_state", "tree_ids", "tree_cycles", "tree_chapter_report"])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    got = rows_of(getattr(plans, name)(spark, odd))
    assert got == duck_rows(odd, getattr(hierarchy_sql, name.upper() + "_SQL"))


def test_contents_with_closed_targets(forest):
    targets = H.targets_by_name_prefix(forest, "Appendix")
    state = H.close(forest, targets)
    out = [(r.position, r.line) for r in H.contents(forest, state).orderBy("position").collect()]
    assert out == [
        (1, "- 1. Intro ( 5 )"),
        (2, "+   1. Appendix A ( 3 )"),
        (3, "-   2. Body ( 7 )"),
        (4, "-     1. Deep ( 2 )"),
        (5, "- 2. Later ( 6 )"),
        (6, "-   1. Forward ( 1 )"),
        (7, "- 3. Orphan ( 2 )"),
        (8, "- 4. Case ( 1 )"),
    ]


def test_contents_after_closing_and_opening_roots(forest):
    roots = forest.where("parent_id is null")
    state = H.open_nodes(forest, roots, H.close(forest, roots))
    out = [(r.position, r.line) for r in H.contents(forest, state).orderBy("position").collect()]
    assert out == [
        (1, "- 1. Intro ( 5 )"),
        (2, "+   1. Appendix A ( 3 )"),
        (3, "+   2. Body ( 7 )"),
        (4, "- 2. Later ( 6 )"),
        (5, "-   1. Forward ( 1 )"),
        (6, "- 3. Orphan ( 2 )"),
        (7, "- 4. Case ( 1 )"),
    ]


def test_closed_node_on_a_cycle_stays_out(spark, chapters):
    state = spark.createDataFrame([("j", False), ("a", False)], "id string, is_open boolean")
    out = {r.id for r in H.contents(H.link(chapters), state).collect()}
    assert out == set("aghmf")


def test_requested_ids_only(spark, chapters, forest):
    asked = spark.createDataFrame([("b",), ("b",), ("a",), ("l",), ("nowhere",), (None,)], "id string")
    linked = H.link(chapters)
    assert rows_of(H.ancestors(forest, 2, asked)) == [("b", "a", 1, 1)]
    below = {(r.id, r.descendant_id) for r in H.descendants(forest, 1, requested=asked).collect()}
    assert below == {("a", "b"), ("a", "c"), ("b", "e")}
    assert rows_of(H.siblings(forest, asked)) == [("b", "c", 2, 1)]
    assert rows_of(H.total_length(linked, asked)) == [("a", 21), ("b", 7)]
    assert rows_of(H.extreme_in_subtree(linked, True, asked)) == [("a", "c", 7, False), ("b", "e", 4, False)]
    report = {r.id: tuple(r)[1:] for r in H.node_report(linked, asked).collect()}
    assert report == {
        "a": (True, None, 0, 0, 4, 21, "c", "d"),
        "b": (True, "a", 1, 1, 1, 7, "e", "b"),
        "l": (False,) + (None,) * 7,
        "nowhere": (False,) + (None,) * 7,
        None: (False,) + (None,) * 7,
    }


def test_equal_lengths_take_greatest_and_smallest_id(spark):
    rows = [("p", "P", 1, None, 0), ("x", "X", 4, "p", 1), ("y", "Y", 4, "p", 2), ("z", "Z", 1, "p", 3)]
    nodes = spark.createDataFrame(rows, CHAPTERS_SCHEMA)
    assert rows_of(H.extreme_in_subtree(nodes, True).where("id = 'p'")) == [("p", "y", 4, False)]
    assert rows_of(H.extreme_in_subtree(nodes, False).where("id = 'p'")) == [("p", "p", 1, True)]


def test_no_nodes(spark):
    none = H.link(spark.createDataFrame([], CHAPTERS_SCHEMA))
    for rows in (H.paths(none), H.cycles(none), H.contents(none), H.total_length(none)):
        assert rows.collect() == []


def test_deep_chain_with_long_ids(spark):
    n = 20_000
    name = F.concat(F.repeat(F.lit("x"), F.lit(1000)), "i")
    rows = spark.range(n).select(F.col("id").cast("string").alias("i"), F.col("id").alias("ord"))
    up = spark.range(n).select((F.col("id") - 1).cast("string").alias("i"), F.col("id").alias("ord"))
    parents = up.where("ord > 0").select(name.alias("parent_id"), "ord")
    chain = rows.select(name.alias("id"), F.lit("n").alias("name"), F.lit(1).alias("length"), "ord").join(
        parents, "ord", "left"
    )
    totals = H.total_length(chain).agg(F.count("*"), F.min("total_length"), F.max("total_length"), F.sum("total_length"))
    assert tuple(totals.first()) == (n, 1, n, n * (n + 1) // 2)
