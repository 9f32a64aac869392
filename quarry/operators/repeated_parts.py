"""Parts of trees that occur in several files: equal names and structure from a chapter down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.hierarchy import contents, gather
from quarry.session import checkpointed

#: Primes below 2**31 and a base for each. Products of two remainders fit 64 bits.
FIELDS = [(2147483647, 48271), (2147483629, 69621), (2147483587, 1103515245)]
#: Exponents are read as four digits of ten bits.
_DIGITS, _DIGIT_BITS = 4, 10


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent % prime``, by a table of powers for each digit of the exponent; exponents reach 2**40."""
    done = None
    for shift in range(0, _DIGITS * _DIGIT_BITS, _DIGIT_BITS):
        powers = ",".join(str(pow(base, digit << shift, prime)) for digit in range(1 << _DIGIT_BITS))
        digit = F.shiftright(exponent, shift).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1)).cast("int")
        factor = F.get(F.split(F.lit(powers), ",").cast("array<bigint>"), digit)
        done = factor if done is None else done * factor % prime
    return done


def numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with numbers for ids, in the same order, and the ids as ``key``: numbers are quick to join and sort."""
    placed = checkpointed(nodes.orderBy("id").withColumn("_no", F.monotonically_increasing_id()))
    parents = placed.select(F.col("id").alias("_parent"), F.col("_no").alias("_parent_no"))
    linked = placed.join(parents, F.col("parent_id") == F.col("_parent"), "left").drop("parent_id", "_parent")
    return checkpointed(linked.withColumnsRenamed({"id": "key", "_no": "id", "_parent_no": "parent_id"}))


def fingerprints(nodes: DataFrame, file_col: str) -> DataFrame:
    """(id, n_chapters, part): the size of each node's part and a fingerprint of its names and structure.

    ``nodes`` has the columns of a linked tree and the file, which numbers its own outline. Nodes that reach no root are left out.

    The names and numbers of children in reading order describe a part completely.
    The fingerprint is a polynomial over them, with remainders by three primes: sums over the part can be gathered in any order, and
    dividing by the power of the top's position makes equal parts equal wherever they stand. Among a
    billion parts, the chance that any two different ones agree is under one in a billion.
    """
    places = contents(nodes, per=[file_col]).select("id", "position")
    children = nodes.where("parent_id is not null").groupBy(F.col("parent_id").alias("id")).agg(F.count("*").alias("n_children"))
    placed = nodes.join(places, "id").join(children, "id", "left")
    digest = F.md5(F.concat_ws(":", F.coalesce("n_children", F.lit(0)), "name"))
    terms = {
        f"part{i}": F.conv(F.substring(digest, 10 * i + 1, 10), 16, 10).cast("long") % prime * _power(base, F.col("position"), prime) % prime
        for i, (prime, base) in enumerate(FIELDS)
    }
    placed = checkpointed(placed.select("id", "parent_id", "position", *[term.alias(name) for name, term in terms.items()]))
    sums = gather(placed, below={"n_chapters": (F.lit(1).cast("long"), F.sum), **{name: (F.col(name), F.sum) for name in terms}})
    moved = [
        F.col(f"part{i}") % prime * _power(pow(base, -1, prime), F.col("position"), prime) % prime
        for i, (prime, base) in enumerate(FIELDS)
    ]
    return sums.join(placed.select("id", "position"), "id").select("id", "n_chapters", F.struct("n_chapters", *moved).alias("part"))


def repeated_parts(nodes: DataFrame) -> DataFrame:
    """Greatest parts of two chapters or more that also stand in another file.

    ``nodes`` are linked chapters whose ``id`` is a struct (file_name, id). Returns (file_name, id, n_chapters, n_files,
    first_file_name, first_id) for each such part: ``n_files`` have an equal one, the first of them at
    ``first_id`` in ``first_file_name``. Parts inside a greater repeated part are not listed, but count for others.
    """
    nodes = numbered(nodes)
    tops = nodes.select("id", "key", "parent_id", "ord")
    found = checkpointed(fingerprints(nodes, "file_name").where("n_chapters > 1").join(tops, "id"))
    # One row for each file first, so that a part that is everywhere is counted in all tasks.
    in_file = found.groupBy("part", F.col("key.file_name").alias("file_name")).agg(F.min(F.struct("ord", "key.id")).alias("first"))
    shared = (
        in_file.groupBy("part")
        .agg(F.count("*").alias("n_files"), F.min(F.struct("file_name", "first.ord", "first.id")).alias("first"))
        .where("n_files > 1")
    )
    repeated = checkpointed(found.join(shared, "part"))
    # What stands below a repeated chapter is repeated too, so looking at the parent is enough.
    inner = repeated.select(F.col("id").alias("parent_id"))
    return repeated.join(inner, "parent_id", "left_anti").select(
        "key.file_name",
        "key.id",
        "n_chapters",
        "n_files",
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.id").alias("first_id"),
    )
