"""Reject low-quality documents by fixed rules and as outliers among documents of their language and source.

Outliers are found by robust distances. The mean and covariance of a group's
statistics come from the three quarters of its documents with the smallest covariance determinant,
so that junk can't shape the measure that it is judged by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

_SPACE = r"[ \t-\r]+"
_REST = 2**31 - 1
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_statistics(docs: DataFrame, text_col: str, keep: list[Column]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with counts of words, characters and lines of a text; NULL and empty texts have zeros.

    Words stand between white space. ``word_chars`` are their characters, ``n_symbols`` the text's characters of
    ``#*$%&|<>``, ``n_lines`` its lines with a word, ``n_dup_lines`` those that equal an earlier one, and
    ``n_repeat_words`` the words in three-word windows that the text has twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    rows = docs.select(
        *keep,
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, _SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1)).otherwise(F.array().cast("array<int>"))
    windows = F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", 2, _REST).alias("b"), F.slice("words", 3, _REST).alias("c"), places.alias("at")
    )
    full = F.slice(windows, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    rows = rows.withColumn("windows", F.sort_array(full))

    def same(window: Column, other: Column) -> Column:
        return F.coalesce((window["a"] == other["a"]) & (window["b"] == other["b"]) & (window["c"] == other["c"]), F.lit(False))

    # Equal windows are neighbours once sorted.
    again = F.filter(
        "windows",
        lambda w, i: same(w, F.get("windows", i + 1)) | F.when(i > 0, same(w, F.get("windows", i - 1))).otherwise(False),
    )
    rows = rows.withColumn("again", F.sort_array(F.transform(again, lambda w: w["at"])))
    # Each such window adds the words that the next one doesn't begin with.
    fresh = F.transform("again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - at, F.lit(3))))
    return rows.select(
        *rows.columns[: len(keep)],
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(fresh, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )


#: Statistics that documents are compared by, and the least standard deviation that a group is taken to have in each.
#: Constants in the denominators keep short texts, whose shares vary by chance, near the others.
MEASURES = {
    "log of words": ("ln(n_words + 50)", 0.3),
    "log of word length": ("ln((word_chars + 50) / (n_words + 10))", 0.05),
    "root of symbol share": ("sqrt(n_symbols / (word_chars + 50))", 0.05),
    "root of repeated line share": ("sqrt(n_dup_lines / (n_lines + 10))", 0.1),
    "root of repeated word share": ("sqrt(n_repeat_words / (n_words + 50))", 0.1),
}


def _pairs(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _sum(terms: list[Column]) -> Column:
    return sum(terms, F.lit(0.0))


def _moment_names(size: int) -> list[str]:
    return ["n", *[f"s{i}" for i in range(size)], *[f"q{i}{j}" for i, j in _pairs(size)]]


def _moments(rows: DataFrame, size: int, prior: dict[str, float]) -> DataFrame:
    """Number, sums and sums of products of x0, x1, ... for each group and start, with ``prior`` added to them."""
    sums = [F.count("*"), *[F.sum(f"x{i}") for i in range(size)]]
    sums += [F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in _pairs(size)]
    named = [(total + prior.get(name, 0.0)).alias(name) for name, total in zip(_moment_names(size), sums)]
    return rows.groupBy("group", "start").agg(*named)


def _estimate(moments: DataFrame, least_deviations: list[float]) -> DataFrame:
    """Add means m0, ..., the inverse w00, ... of the covariance's Cholesky factor, and ``spread``, half the log of its determinant."""
    size = len(least_deviations)
    c = F.col
    found = moments.withColumns({f"m{i}": c(f"s{i}") / c("n") for i in range(size)})
    for i, j in _pairs(size):
        value = c(f"q{i}{j}") / c("n") - c(f"m{i}") * c(f"m{j}")
        if i == j:
            value = F.greatest(value, F.lit(0.0)) + least_deviations[i] ** 2
        found = found.withColumn(f"c{i}{j}", value)
    for j in range(size):
        found = found.withColumn(f"l{j}{j}", F.sqrt(c(f"c{j}{j}") - _sum([c(f"l{j}{k}") * c(f"l{j}{k}") for k in range(j)])))
        below = {
            f"l{i}{j}": (c(f"c{i}{j}") - _sum([c(f"l{i}{k}") * c(f"l{j}{k}") for k in range(j)])) / c(f"l{j}{j}")
            for i in range(j + 1, size)
        }
        found = found.withColumns(below) if below else found
    for i in range(size):
        row = {f"w{i}{j}": -_sum([c(f"l{i}{k}") * c(f"w{k}{j}") for k in range(j, i)]) / c(f"l{i}{i}") for j in range(i)}
        found = found.withColumns(row | {f"w{i}{i}": 1 / c(f"l{i}{i}")})
    spread = _sum([F.log(f"l{i}{i}") for i in range(size)])
    means, factor = [f"m{i}" for i in range(size)], [f"w{i}{j}" for i, j in _pairs(size)]
    return found.select(*moments.columns, spread.alias("spread"), *means, *factor)


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of x0, x1, ... by the columns of ``_estimate``."""
    off = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(size)]
    return _sum([F.pow(_sum([F.col(f"w{i}{j}") * off[j] for j in range(i + 1)]), 2) for i in range(size)])


def _least_determinant(
    rows: DataFrame, least_deviations: list[float], share: float, steps: int, prior: dict[str, float]
) -> DataFrame:
    """One estimate for each group of ``rows`` (group, x0, x1, ...), from the ``share`` of rows with the least determinant.

    Two starts are improved in ``steps`` steps: the rows nearest to the group's medians, and all rows. Each step
    takes the rows nearest by the last estimate, which lowers the determinant until it settles. The better end counts.
    """
    size = len(least_deviations)
    xs = [f"x{i}" for i in range(size)]
    # Tables of a row for each group go to all tasks while they are a few megabytes, so that large groups stay spread.
    few = rows.select("group").distinct().count() <= 5_000
    small = F.broadcast if few else lambda df: df
    medians = rows.groupBy("group").agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(xs)])
    near = _sum([F.pow((F.col(x) - F.col(f"m{i}")) / least_deviations[i], 2) for i, x in enumerate(xs)])
    starts = rows.join(small(medians), "group").withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    measured = starts.withColumn("distance", F.when(F.col("start") == 0, near).otherwise(0.0))
    for _ in range(steps):
        measured = measured.select("group", "start", "distance", *xs)
        limits = measured.groupBy("group", "start").agg(F.percentile_approx("distance", share, F.lit(10_000)).alias("limit"))
        nearest = measured.join(small(limits), ["group", "start"]).where("distance <= limit")
        # One row for each group and start. Stored, it keeps the next step's plan short.
        found = checkpointed(_estimate(_moments(nearest, size, prior), least_deviations))
        measured = rows.join(small(found), "group").withColumn("distance", _distance(size))
    best = found.groupBy("group").agg(F.min(F.struct("spread", "start")).alias("best"))
    return found.join(best, "group").where("start = best.start").drop("best")


def quality_rules(
    docs: DataFrame,
    by: tuple[str, ...] = ("lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = 50,
    most_repeated: float = 0.5,
    most_distance: float = 30.0,
    share: float = 0.75,
    steps: int = 3,
    prior_rows: int = 50,
) -> DataFrame:
    """One row per row of ``docs``: id, the counts of ``text_statistics``, base_failed, distance and kept.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or with more than ``most_repeated`` of them in
    repeated three-word windows; NULL and empty texts are such. The others are compared by ``MEASURES`` with those
    that share their ``by`` columns (NULL is a value like others): ``distance`` is the squared Mahalanobis distance under
    the group's minimum covariance determinant, taken over ``share`` of its rows. Of normal rows, one in 68,000 is
    further than 30 away. Every group also counts ``prior_rows`` rows like the whole corpus's, so that a group of a
    few documents is judged much like the corpus, and a large one by itself. ``kept`` is false for failed
    and for distant texts. Repeated rows are judged alike.
    """
    stats = text_statistics(docs, text_col, [F.col(id_col).alias("_id"), F.struct(*by).alias("_group")])
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measures = {f"x{i}": F.expr(value) for i, (value, _) in enumerate(MEASURES.values())}
    rows = checkpointed(stats.withColumns({"base_failed": failed, "_corpus": F.lit(0), **measures}))
    deviations = [deviation for _, deviation in MEASURES.values()]

    judged = rows.where(~F.col("base_failed"))
    whole = judged.select(F.col("_corpus").alias("group"), *measures)
    corpus = _least_determinant(whole, deviations, share, steps, {}).first()
    names = _moment_names(len(deviations))
    prior = {name: corpus[name] / corpus["n"] * prior_rows for name in names} if corpus else {}
    judged = judged.select(F.col("_group").alias("group"), *measures)
    groups = _least_determinant(judged, deviations, share, steps, prior).withColumnRenamed("group", "_group")
    distance = F.when(~F.col("base_failed"), _distance(len(deviations)))
    return (
        rows.join(groups, "_group", "left")
        .withColumn("distance", distance)
        .select(
            F.col("_id").alias(id_col),
            *COUNTS,
            "base_failed",
            "distance",
            (~F.col("base_failed") & (F.col("distance") <= most_distance)).alias("kept"),
        )
    )
