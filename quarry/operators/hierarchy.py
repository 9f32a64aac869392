"""Set-based queries on a parent-child table (a chapter tree, a bill of
materials, a category tree).

Input rows are ``id, name, length, parent_id, ord``; ``ord`` is the input
position and orders siblings. Every query answers for all nodes at once.

Values over ancestors or subtrees (depths, totals, paths) are gathered by
pointer doubling: every node keeps one pointer, first to its parent, and the
values gathered on the way to it. Each round adds what the target has gathered
and moves the pointer to the target's pointer, so a forest of depth D needs
about log2(D) rounds. Each is checkpointed to the session's shared checkpoint
folder; nodes that reached a root are written once and only the others move on.
When a round no longer settles any node, those left are on or under a cycle.

In a large forest most nodes have no or few nodes below them. These are taken off
first, level by level from below, and put back when their parents have their
values. So they take part in two joins instead of all rounds, which are left
to the few nodes of long chains.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import running_total
from quarry.session import checkpointed

NODE_COLUMNS = ["id", "name", "length", "parent_id", "ord"]


def first_rows(chapters: DataFrame) -> DataFrame:
    """One row per id: the one with the least ``ord`` (later repeats are ignored).

    Rows of one id that share an ``ord`` are ordered by their remaining
    columns, so the pick never depends on partitioning.
    """
    first = chapters.groupBy("id").agg(
        F.min(F.struct("ord", "name", "length", "parent_id")).alias("r")
    )
    return first.select(
        "id",
        F.col("r.name").alias("name"),
        F.col("r.length").alias("length"),
        F.col("r.parent_id").alias("parent_id"),
        F.col("r.ord").alias("ord"),
    )


def duplicates(chapters: DataFrame) -> DataFrame:
    """Ids found on two or more rows, with the number of rows and the kept ``ord``."""
    return (
        chapters.groupBy("id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("ord").alias("first_ord"))
        .where(F.col("occurrences") >= 2)
    )


def link(chapters: DataFrame) -> DataFrame:
    """Resolve parents: keep ``parent_id`` only if it is exactly a known id.

    A parent listed after its child still counts; NULL, empty and unknown
    parents make roots. Cycles are kept as they are.
    """
    nodes = first_rows(chapters)
    known = nodes.select(F.col("id").alias("_pid"))
    return nodes.join(known, nodes["parent_id"] == known["_pid"], "left").select(
        "id", "name", "length", F.col("_pid").alias("parent_id"), "ord"
    )


def lookup(chapters: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Case-sensitive lookup of requested ids (default: every referenced parent id)."""
    if requested is None:
        requested = (
            chapters.where(F.col("parent_id").isNotNull() & (F.col("parent_id") != ""))
            .select(F.col("parent_id").alias("id"))
            .distinct()
        )
    nodes = first_rows(chapters).select(
        F.col("id").alias("_id"), "name", "length"
    )
    return requested.join(nodes, requested["id"] == nodes["_id"], "left").select(
        "id", F.col("_id").isNotNull().alias("found"), "name", "length"
    )


def name_index(linked: DataFrame) -> DataFrame:
    """Each distinct name with the id of its first node (least ``ord``, then
    least id) and the node count (one scalar brought to the driver)."""
    n_nodes = linked.count()
    return linked.groupBy("name").agg(F.min(F.struct("ord", "id")).alias("f")).select(
        "name", F.col("f.id").alias("id"), F.lit(n_nodes).cast("long").alias("n_nodes")
    )


#: Aggregates that ``gather`` can take over a subtree, each with its form for two values.
_TWO = {F.sum: lambda a, b: a + b, F.max: F.greatest, F.min: F.least}
Above = dict[str, tuple[Column, Callable[[Column, Column], Column]]]
Below = dict[str, tuple[Column, Callable[[Column], Column]]]
#: Up to so many nodes, a pointer round takes hardly longer than starting its jobs.
FEW_NODES = 200_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _written(df: DataFrame) -> DataFrame:
    """Checkpoint of ``df`` in at most ``spark.sql.shuffle.partitions`` partitions.

    A broadcast join keeps all partitions of the rounds united before it, which would add up.
    """
    return checkpointed(df.coalesce(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def _gathered(name: str, total: Callable[[Column], Column]) -> Column:
    """The node's own value and what it was given as ``_name``, in one; either may be NULL."""
    return F.coalesce(_TWO[total](F.col(name), F.col(f"_{name}")), name, f"_{name}").alias(name)


def _started(linked: DataFrame, above: Above, below: Below) -> DataFrame:
    """Nodes with a pointer ``next`` to their parent and their own values."""
    return linked.select(
        "id",
        F.col("parent_id").alias("next"),
        *[value.alias(name) for name, (value, _) in (above | below).items()],
    )


def _stripped(start: DataFrame, above: Above, below: Below, few_nodes: int) -> tuple[DataFrame, list[DataFrame]]:
    """Take off childless nodes, time and again: (the nodes left, those taken off each time).

    What is taken off has all its ``below`` values, and its parent has been given them. It ends when
    ``few_nodes`` are left, or when less than a quarter goes at once, as in long chains.
    """
    nodes = _written(start.withColumn("_inner", F.lit(True)))
    taken, n_before, n_nodes = [], None, nodes.count()
    while n_nodes > few_nodes and (n_before is None or n_nodes <= 0.75 * n_before):
        given = nodes.where("next is not null").groupBy(F.col("next").alias("_to")).agg(
            F.bool_or("_inner").alias("_has_child"),
            *[total(F.when(~F.col("_inner"), F.col(name))).alias(f"_{name}") for name, (_, total) in below.items()],
        )
        nodes = _written(
            nodes.where("_inner").join(given, F.col("id") == F.col("_to"), "left").select(
                "id",
                "next",
                *above,
                *[_gathered(name, total) for name, (_, total) in below.items()],
                F.coalesce("_has_child", F.lit(False)).alias("_inner"),
            )
        )
        taken.append(nodes.where("not _inner").drop("_inner"))
        n_before, n_nodes = n_nodes, nodes.where("_inner").count()
    left = nodes.where("_inner").drop("_inner")
    if taken and below:
        given = taken[-1].where("next is not null").groupBy(F.col("next").alias("_to")).agg(
            *[total(name).alias(f"_{name}") for name, (_, total) in below.items()]
        )
        left = _written(
            left.join(given, F.col("id") == F.col("_to"), "left").select(
                "id", "next", *above, *[_gathered(name, total) for name, (_, total) in below.items()]
            )
        )
    return left, taken


def _double(start: DataFrame, above: Above, below: Below) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Run the pointer rounds: (id and ``above`` values of nodes that reach a root,
    shares of ``below`` values by id, ``id, next`` of the other nodes, and their number)."""
    settled, active = [start.where("next is null")], start.where("next is not null")
    shares = [start.select("id", *below)]
    n_before, n_active = None, active.count()
    while n_active and n_active != n_before:
        target = _union([*settled, active]).select(*[F.col(c).alias(f"_{c}") for c in ("id", "next", *above)])
        stepped = active.join(target, F.col("next") == F.col("_id")).select(
            "id",
            F.col("_next").alias("next"),
            *[both(F.col(f"_{name}"), F.col(name)).alias(name) for name, (_, both) in above.items()],
            *below,
        )
        if below:
            shares.append(active.select(F.col("next").alias("id"), *below))
            given = active.groupBy(F.col("next").alias("_to")).agg(
                *[total(name).alias(f"_{name}") for name, (_, total) in below.items()]
            )
            stepped = stepped.join(given, F.col("id") == F.col("_to"), "left").select(
                "id", "next", *above, *[_gathered(name, total) for name, (_, total) in below.items()]
            )
        stepped = _written(stepped)
        settled.append(stepped.where("next is null"))
        active = stepped.where("next is not null")
        n_before, n_active = n_active, active.count()
    return _union(settled).select("id", *above), _union(shares), active.select("id", "next"), n_active


def gather(
    linked: DataFrame, above: Above | None = None, below: Below | None = None, few_nodes: int = FEW_NODES
) -> DataFrame:
    """``id`` of every node that reaches a root, with values gathered over the tree.

    ``above`` names values combined over the node and all its ancestors, as
    ``(own value, combine(upper, own))`` with an associative ``combine``.
    ``below`` names values aggregated over the node and all its descendants,
    as ``(own value, F.sum, F.max or F.min)``. Only up to ``few_nodes`` nodes go through the pointer rounds
    as they are; of more, childless ones are taken off first.
    """
    above, below = above or {}, below or {}
    left, taken = _stripped(_started(linked, above, below), above, below, few_nodes)
    found, shares, _, n_looped = _double(left, above, below)
    if below:
        totals = shares.groupBy("id").agg(*[total(name).alias(name) for name, (_, total) in below.items()])
        found = found.join(totals, "id")
    if not taken:
        return _written(found)  # one scan for later plans instead of one for each round
    parts = [_written(found)]
    for level in reversed(taken):
        parts.append(level.where("next is null").drop("next"))
        placed = level.where("next is not null")
        if above or n_looped:
            # Parents were taken off later, or never.
            upper = _union(parts).select(*[F.col(c).alias(f"_{c}") for c in ("id", *above)])
            placed = placed.join(upper, F.col("next") == F.col("_id")).select(
                "id", *[both(F.col(f"_{name}"), F.col(name)).alias(name) for name, (_, both) in above.items()], *below
            )
            if level is not taken[0]:
                placed = _written(placed)
        parts.append(placed.drop("next"))
    return _written(_union(parts))


def _looped(linked: DataFrame, few_nodes: int = FEW_NODES) -> DataFrame:
    """``id, next`` of the nodes that reach no root; ``next`` is on or under the same cycle."""
    left, taken = _stripped(_started(linked, {}, {}), {}, {}, few_nodes)
    _, _, looped, n_looped = _double(left, {}, {})
    for level in reversed(taken if n_looped else []):
        under = level.join(looped.select(F.col("id").alias("_id")), F.col("next") == F.col("_id"), "left_semi")
        looped = _written(looped.unionByName(under))
    return looped


def _steps() -> tuple[Column, Callable[[Column, Column], Column]]:
    """Number of steps to the root, as a value ``above``."""
    return F.when(F.col("parent_id").isNull(), 0).otherwise(1), lambda upper, own: upper + own


def forest(chapters: DataFrame) -> DataFrame:
    """Linked nodes that reach a root; nodes on or under a cycle are left out."""
    linked = link(chapters)
    return _written(linked.join(_looped(linked), "id", "left_anti"))


def cycles(linked: DataFrame) -> DataFrame:
    """Nodes that never reach a root, with ``on_cycle``: whether following parents returns to them.

    Pointers are doubled until no node stops being pointed at; then exactly
    the nodes on cycles still are.
    """
    looped = _looped(linked)
    n_before, n_targets = looped.count(), looped.select("next").distinct().count()
    while n_targets != n_before:
        target = looped.select(F.col("id").alias("_id"), F.col("next").alias("_next"))
        looped = _written(
            looped.join(target, F.col("next") == F.col("_id")).select("id", F.col("_next").alias("next"))
        )
        n_before, n_targets = n_targets, looped.select("next").distinct().count()
    on = looped.select(F.col("next").alias("_on")).distinct()
    return looped.join(on, F.col("id") == F.col("_on"), "left").select("id", F.col("_on").isNotNull().alias("on_cycle"))


def paths(linked: DataFrame) -> DataFrame:
    """Depth, root and id path of every node that reaches a root."""
    found = gather(linked, above={"path": (F.array("id"), lambda upper, own: F.concat(upper, own))})
    return found.select("id", F.col("path")[0].alias("root_id"), (F.size("path") - 1).alias("depth"), "path")


def closure(paths_df: DataFrame) -> DataFrame:
    """Ancestor-descendant pairs with their distance, each node paired with itself."""
    return paths_df.select(
        "id", "depth", F.posexplode("path").alias("pos", "ancestor_id")
    ).select("ancestor_id", "id", (F.col("depth") - F.col("pos")).cast("int").alias("distance"))


def _only(df: DataFrame, requested: DataFrame | None) -> DataFrame:
    """Rows of the requested ids (default: all)."""
    return df if requested is None else df.join(requested.select("id"), "id", "left_semi")


def _with_count(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add the number of rows sharing ``key``.

    Counted with a partially aggregated ``groupBy`` and joined back, rather
    than a window, so a key holding a large share of the rows is never
    buffered by one task (adaptive execution splits it in the join).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(out))
    return df.join(counts, key)


def _near(
    nodes: DataFrame, source: str, target: str, other: str, n: int, requested: DataFrame | None
) -> DataFrame:
    """``id``, ``other``, ``distance`` and count ``n`` of what 1 to ``n`` steps from ``source`` to ``target`` reach."""
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError("the number of levels must be an integer of at least 1")
    steps = nodes.where("parent_id is not null").select(F.col(source).alias("_from"), F.col(target).alias("_to"))
    level = _only(steps.select(F.col("_from").alias("id"), F.col("_to").alias(other)), requested)
    levels = [level]
    for _ in range(n - 1):
        level = level.join(steps, F.col(other) == F.col("_from")).select("id", F.col("_to").alias(other))
        levels.append(level)
    pairs = _union([df.withColumn("distance", F.lit(i)) for i, df in enumerate(levels, 1)])
    return _with_count(pairs, "id", "n")


def ancestors(forest_df: DataFrame, n: int = 3, requested: DataFrame | None = None) -> DataFrame:
    """The nearest ``n`` ancestors of every node (or of the requested ids); roots have none."""
    return _near(forest_df, "id", "parent_id", "ancestor_id", n, requested)


def top_levels(linked: DataFrame, n: int) -> DataFrame:
    """Nodes at most ``n`` steps below a root."""
    levels = [linked.where("parent_id is null")]
    for _ in range(n):
        upper = levels[-1].select(F.col("id").alias("_upper"))
        levels.append(linked.join(upper, F.col("parent_id") == F.col("_upper"), "left_semi"))
    return _union(levels)


def descendants(
    forest_df: DataFrame, n: int = 2, as_coded: bool = False, requested: DataFrame | None = None
) -> DataFrame:
    """Descendants within ``n`` levels of every node (or of the requested ids), with their count.

    ``as_coded=True`` reproduces the original filter: descendants whose own
    depth from the root is at most ``n``, at any distance below the node.
    This form also takes linked nodes with cycles, which it never meets.
    """
    nodes = top_levels(forest_df, n) if as_coded else forest_df
    return _near(nodes, "parent_id", "id", "descendant_id", n, requested)


def total_length(linked: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Sum of lengths over each node (or requested id) and all its descendants."""
    found = gather(linked, below={"total_length": (F.col("length").cast("long"), F.sum)})
    return _only(found, requested)


def extreme_in_subtree(linked: DataFrame, longest: bool = True, requested: DataFrame | None = None) -> DataFrame:
    """Longest (ties: greatest id) or shortest (ties: smallest id) node below each node or
    requested id, itself included."""
    name = "longest_id" if longest else "shortest_id"
    best = gather(linked, below={"best": (F.struct("length", "id"), F.max if longest else F.min)})
    return _only(best, requested).select(
        "id",
        F.col("best.id").alias(name),
        F.col("best.length").alias("length"),
        (F.col("best.id") == F.col("id")).alias("is_self"),
    )


def siblings(forest_df: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Other children of the same parent, with their ``ord`` and count; roots have none."""
    kids = forest_df.where(F.col("parent_id").isNotNull()).select("id", "parent_id", "ord")
    counts = kids.groupBy(F.col("parent_id").alias("_p")).agg((F.count(F.lit(1)) - 1).alias("n"))
    asked = _only(kids.select("id", "parent_id"), requested).join(counts, F.col("parent_id") == F.col("_p"))
    other = kids.select(
        F.col("parent_id").alias("_q"), F.col("id").alias("sibling_id"), F.col("ord").alias("sibling_ord")
    )
    return asked.join(other, (F.col("parent_id") == F.col("_q")) & (F.col("id") != F.col("sibling_id"))).select(
        "id", "sibling_id", "sibling_ord", "n"
    )


def node_report(linked: DataFrame, requested: DataFrame) -> DataFrame:
    """Place, relatives, total length and extremes of each distinct requested id.

    Ids that are no node, or on or under a cycle, have ``found`` false and
    NULL in all other columns.
    """
    by_length = F.struct("length", "id")
    facts = gather(
        linked,
        above={"depth": _steps()},
        below={
            "n_nodes": (F.lit(1).cast("long"), F.sum),
            "total_length": (F.col("length").cast("long"), F.sum),
            "longest": (by_length, F.max),
            "shortest": (by_length, F.min),
        },
    )
    children = linked.groupBy(F.col("parent_id").alias("_p")).agg((F.count(F.lit(1)) - 1).alias("_others"))
    asked = requested.select("id").distinct()
    nodes = _only(linked.select("id", "parent_id"), asked).join(facts, "id")
    nodes = nodes.join(children.where("_p is not null"), F.col("parent_id") == F.col("_p"), "left")
    return asked.join(nodes.withColumn("_found", F.lit(True)), "id", "left").select(
        "id",
        F.coalesce("_found", F.lit(False)).alias("found"),
        "parent_id",
        "depth",
        F.when(F.col("_found"), F.coalesce("_others", F.lit(0))).alias("n_siblings"),
        (F.col("n_nodes") - 1).alias("n_descendants"),
        "total_length",
        F.col("longest.id").alias("longest_id"),
        F.col("shortest.id").alias("shortest_id"),
    )


def contents(linked: DataFrame, is_open: DataFrame | None = None, per: list[str] | None = None) -> DataFrame:
    """Numbered, indented outline in reading order (roots by ``ord``, then subtrees).

    Siblings are ordered by ``ord``, then id. With ``is_open`` (``id,
    is_open``; missing ids count as open) nodes under a closed node are
    hidden, closed lines start with '+', and positions count visible lines
    only. ``per`` names columns that separate outlines (one for each file,
    say); they are returned too.

    A node stands 1 line below its parent plus the lines of its earlier
    siblings' subtrees, so its position is the sum of these steps from the
    root. No task needs a whole tree, or all children of one parent.
    """
    per = per or []
    nodes = linked.withColumn("_closed", F.lit(False)).withColumn("_cut", F.lit(False))
    if is_open is not None:
        closed = is_open.where(~F.col("is_open")).select(F.col("id").alias("_shut")).distinct()
        above = closed.select(F.col("_shut").alias("_shut_above"))
        nodes = (
            linked.join(closed, F.col("id") == F.col("_shut"), "left")
            .join(above, F.col("parent_id") == F.col("_shut_above"), "left")
            .withColumn("_closed", F.col("_shut").isNotNull())
            .withColumn("_cut", F.col("_shut_above").isNotNull())
            .drop("_shut", "_shut_above")
        )
    # Links to closed nodes are cut, so that hidden subtrees count nowhere.
    shown = gather(
        nodes.withColumn("parent_id", F.when(~F.col("_cut"), F.col("parent_id"))),
        above={"depth": _steps(), "_hidden": (F.col("_cut"), lambda upper, own: upper | own)},
        below={"_lines": (F.lit(1).cast("long"), F.sum)},
    )
    family = F.struct("parent_id", *per)  # a struct, since NULL parents must match each other
    nodes = _written(nodes.join(shown.where(~F.col("_hidden")), "id"))
    numbered = running_total(
        nodes.select("id", "parent_id", "ord", "_lines", family.alias("_family"), F.lit(1).alias("_one")),
        ["_family"],
        ["ord", "id"],
        ["_one", "_lines"],
        ["sibling_no", "_upto"],
    )
    places = gather(
        numbered,
        above={
            "position": (F.col("_upto") - F.col("_lines") + 1, lambda upper, own: upper + own),
            "sibling_no": (F.col("sibling_no"), lambda upper, own: own),
        },
    )
    line = F.concat(
        F.when(F.col("_closed"), "+").otherwise("-"),
        F.repeat(F.lit(" "), F.col("depth") * 2 + 1),
        F.col("sibling_no").cast("string"),
        F.lit(". "),
        F.col("name"),
        F.lit(" ( "),
        F.col("length").cast("string"),
        F.lit(" )"),
    )
    return nodes.join(places, "id").select(
        *per, "id", "position", "depth", F.col("sibling_no").cast("int").alias("sibling_no"), line.alias("line")
    )


def targets_by_name_prefix(nodes: DataFrame, prefix: str) -> DataFrame:
    """Ids of nodes whose name starts with ``prefix`` (case-sensitive, untrimmed)."""
    return nodes.where(F.col("name").startswith(prefix)).select("id")


def _state_or(nodes: DataFrame, state: DataFrame | None, default: bool) -> DataFrame:
    """Add ``_was``: whether the node was open in ``state``, or ``default``."""
    if state is None:
        return nodes.withColumn("_was", F.lit(default))
    given = state.select(F.col("id").alias("_sid"), F.col("is_open").alias("_given"))
    joined = nodes.join(given, F.col("id") == F.col("_sid"), "left")
    return joined.withColumn("_was", F.coalesce("_given", F.lit(default)))


def close(linked: DataFrame, targets: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Close each target and its whole subtree.

    Other nodes keep their state from ``state`` (``id, is_open``); without
    it every node starts open. Closing twice equals closing once.
    """
    t = targets.select(F.col("id").alias("_tid")).distinct()
    marked = linked.join(t, F.col("id") == F.col("_tid"), "left")
    closed = gather(marked, above={"_closed": (F.col("_tid").isNotNull(), lambda upper, own: upper | own)})
    return _state_or(closed, state, True).select("id", (F.col("_was") & ~F.col("_closed")).alias("is_open"))


def open_nodes(forest_df: DataFrame, targets: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Open each target and those of its direct children that are leaves.

    Other nodes keep their state from ``state``; without it every node
    starts closed.
    """
    t = targets.select(F.col("id").alias("_tid")).distinct()
    parents = forest_df.where(F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("_pid")
    ).distinct()
    leaves = forest_df.join(parents, F.col("id") == F.col("_pid"), "left_anti")
    leaf_children = leaves.join(t, F.col("parent_id") == F.col("_tid"), "left_semi").select(
        F.col("id").alias("_oid")
    )
    opened = t.select(F.col("_tid").alias("_oid")).unionByName(leaf_children).distinct()
    before = _state_or(forest_df.select("id"), state, False)
    return before.join(opened, F.col("id") == F.col("_oid"), "left").select(
        "id", (F.col("_was") | F.col("_oid").isNotNull()).alias("is_open")
    )


def open_all(linked: DataFrame) -> DataFrame:
    return linked.select("id", F.lit(True).alias("is_open"))
