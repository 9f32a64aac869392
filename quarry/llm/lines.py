"""Remove lines that repeat an earlier line, exactly or up to one word inserted, deleted or replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed, scratch_path

_FILTER_BITS = 1 << 26
#: Characters of scripts that put no spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _spaced(text: Column) -> Column:
    """``text`` with spaces for tabs, and around each character of a script without spaces."""
    tabless = F.replace(text, F.lit("\t"), F.lit(" "))
    apart = F.regexp_replace(tabless, rf"(?<={_UNSPACED})(?=[^ \n])|(?<=[^ \n])(?={_UNSPACED})", " ")
    # Such characters take three bytes or more.
    return F.when((F.octet_length(text) > F.length(text) + 1) & text.rlike(_UNSPACED), apart).otherwise(tabless)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(at, text, n, line): place (id, line number), spaced text, words and hash of each line that is not blank."""
    cut = docs.select(F.col(id_col).alias("_id"), F.posexplode(F.split(_spaced(F.col(text_col)), "\n")).alias("_no", "text"))
    letters = F.octet_length(F.replace("text", F.lit(" "), F.lit("")))
    rows = cut.where((letters > 0) & (F.col("text") != "\r")).select(
        F.struct(F.col("_id").alias("id"), F.col("_no").alias("line")).alias("at"),
        "text",
        (F.octet_length("text") - letters + 1).alias("n"),
    )
    return rows.withColumn("line", F.xxhash64("text"))


def _half_keys() -> Column:
    """Keys of which two lines one edit apart share at least one.

    An edit leaves the first or the second half of the longer line as it is,
    so a line is filed by its halves and, as the shorter one, by those that a line one word longer would have.
    """
    n = F.col("n")
    keys = []
    for length in (n, n + 1):
        half = F.shiftright(length, 1)
        keys.append(F.xxhash64(F.lit("first"), length, F.call_function("substring_index", F.col("text"), F.lit(" "), half)))
        keys.append(F.xxhash64(F.lit("last"), length, F.call_function("substring_index", F.col("text"), F.lit(" "), half - length)))
    return F.array(*keys)


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether word lists differ by exactly one inserted, deleted or replaced word."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first = F.array_position(same, F.lit(False)).cast("int")
    longer = F.greatest(F.size(a), F.size(b))
    rest_a = F.slice(a, first + F.when(F.size(a) >= F.size(b), 1).otherwise(0), longer)
    rest_b = F.slice(b, first + F.when(F.size(b) >= F.size(a), 1).otherwise(0), longer)
    return (first > 0) & (F.abs(F.size(a) - F.size(b)) <= 1) & (rest_a == rest_b)


def _variants(lines: DataFrame) -> DataFrame:
    """(key, role, line, at): every line's deletion neighbourhood as hashed keys.

    The hash of a word list is the XOR of hashes of each word with its place,
    so running XORs give all variants of a line in one pass. Role "replaced"
    keys also hold the place of the missing word: lines that share one differ
    in that word only. A "shortened" line shares a key with the "full" line that it becomes.
    """
    words = lines.select("line", "at", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    here, before = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)
    whole = Window.partitionBy("line")
    upto = whole.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = words.select(
        "line",
        "at",
        "n",
        "i",
        F.bit_xor(here).over(whole).alias("full"),
        F.bit_xor(here).over(upto).bitwiseXOR(here).alias("left"),
        F.bit_xor(before).over(whole).bitwiseXOR(F.bit_xor(before).over(upto)).alias("right"),
    )
    rest = F.col("left").bitwiseXOR(F.col("right"))

    def entry(role: str, *parts: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.xxhash64(*parts).alias("key"))

    n, i = F.col("n"), F.col("i")
    own = F.array(entry("replaced", n, i, rest), entry("shortened", n - 1, rest))
    all_ = F.when(i == 0, F.array_append(own, entry("full", n, F.col("full")))).otherwise(own)
    return hashed.select("line", "at", F.inline(all_))


def _likely(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """The ``rows`` whose hash ``name`` may be in ``wanted``, so that few others are shuffled.

    The filter is a bitmap of fixed size, 8 MB at most, in 2048 rows. The fuller it is, the more
    rows pass; none that is wanted is lost.
    """
    spot = F.pmod(name, F.lit(_FILTER_BITS))
    place, bucket = F.bitmap_bit_position(spot), F.bitmap_bucket_number(spot)
    bits = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_bucket", bucket)
        .join(F.broadcast(bits), "_bucket")
        .where(F.getbit(byte, (place % 8).cast("int")) == 1)
        .select(*rows.columns)
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """Every line that an earlier line repeats: (id, line, first id, first line, edits).

    Lines are what line feeds separate, counted from 0, and are compared as
    lists of words, which are what single spaces or tabs separate; in scripts without spaces
    each character is a word. Earlier means a smaller (id, line number), NULL ids first.
    ``first_*`` name the earliest line that is equal or one word edit away (``edits`` 0 or
    1), be it kept or not. Equal lines are found at any length; those of fewer than
    ``min_words`` words are too short to count as repeated when a word differs: it may be all that they say. Blank lines are left
    alone, so NULL and empty texts have no rows. Rows equal in id count as one document's places.
    """
    lines = _lines(docs, id_col, text_col)
    # Texts are cut twice: here, and where the words of likely copies are needed.
    path = scratch_path(docs.sparkSession, "lines")
    keys = F.when(F.col("n") >= min_words, _half_keys())
    lines.select("at", "line", "n", keys.alias("keys")).write.parquet(path)
    places = docs.sparkSession.read.parquet(path)
    filed = checkpointed(places.groupBy("line").agg(F.min("at").alias("first"), F.count("*").alias("n")))
    halves = places.select("line", F.explode("keys").alias("key"))
    shared = halves.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low != high")
    shared = checkpointed(shared.select("key"))
    # Inner joins with unique keys: Spark would run semi joins before the filter, on all rows.
    near = checkpointed(_likely(halves, shared, "key").distinct().join(shared, "key").select("line").distinct())
    asked = near.join(filed, "line").select("line", F.col("first").alias("at"))
    # One text for each different line: the row of its first place.
    found = _likely(lines, near, "line").join(asked, ["line", "at"]).dropDuplicates(["line"])
    texts = checkpointed(found.select("line", "at", F.split("text", " ").alias("words")))
    entries = _variants(texts)
    pick = {"replaced": "replaced", "shortened": "full", "full": "shortened"}
    earliest = entries.groupBy("key").agg(
        *[F.min(F.when(F.col("role") == r, F.struct("at", "line"))).alias(r) for r in pick]
    )
    partner = F.coalesce(*[F.when(F.col("role") == r, F.col(p)) for r, p in pick.items()])
    pairs = (
        entries.join(earliest, "key")
        .select("line", "at", partner.alias("other"))
        .where("other.at < at")
        .select("line", F.col("other.line").alias("other"), F.col("other.at").alias("other_at"))
        .distinct()
    )
    mine = texts.select("line", F.col("words").alias("a"))
    theirs = texts.select(F.col("line").alias("other"), F.col("words").alias("b"))
    edited = (
        pairs.join(mine, "line")
        .join(theirs, "other")
        .where(_one_edit_apart(F.col("a"), F.col("b")))
        .groupBy("line")
        .agg(F.min("other_at").alias("near"))
    )
    known = checkpointed(
        filed.join(edited, "line", "left").where("n > 1 or near is not null").select("line", "first", "near")
    )
    source = F.coalesce("near", "first")
    return (
        _likely(places.select("at", "line"), known, "line")
        .join(known, "line")
        .where(F.col("near").isNotNull() | (F.col("at") != F.col("first")))
        .select(
            F.col("at.id").alias(id_col),
            F.col("at.line").alias("line"),
            source["id"].alias(f"first_{id_col}"),
            source["line"].alias("first_line"),
            F.col("near").isNotNull().cast("int").alias("edits"),
        )
    )


def without_lines(docs: DataFrame, lines: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the ``lines`` (id, line) listed; texts that lose none stay as they are."""
    gone = lines.groupBy(F.col(id_col).alias("_id")).agg(F.array_sort(F.collect_set("line")).alias("_gone"))
    packed = docs.select(F.struct("*").alias("_doc"))
    rows = packed.join(gone, F.col("_doc")[id_col].eqNullSafe(F.col("_id")), "left")
    all_ = F.split(F.col("_doc")[text_col], "\n")
    cuts = F.concat(F.array(F.lit(-1)), F.col("_gone"), F.array(F.size(all_)))
    runs = F.transform(
        F.sequence(F.lit(1), F.size(cuts) - 1),
        lambda k: F.slice(all_, F.element_at(cuts, k) + 2, F.element_at(cuts, k + 1) - F.element_at(cuts, k) - 1),
    )
    left = F.when(F.col("_gone").isNull(), F.col("_doc")[text_col]).otherwise(F.array_join(F.flatten(runs), "\n"))
    return rows.select(*[left.alias(c) if c == text_col else F.col("_doc")[c].alias(c) for c in docs.columns])
