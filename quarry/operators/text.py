"""Word statistics over article lines in several languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.words import (
    DEFAULT_PROFILES,
    SEPARATOR_CLASS,
    cleaned_text,
    language_of,
    word_is_valid,
)


def text_scan(articles: DataFrame, profiles=DEFAULT_PROFILES, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per article line: the ``keep`` columns, its language (NULL for unknown folders) and its text."""
    return articles.select(*keep, language_of(F.col("folder"), profiles).alias("language"), "text")


def tokens(
    articles: DataFrame,
    profiles=DEFAULT_PROFILES,
    allow_double_hyphen: bool = True,
    keep: tuple[str, ...] = ("line_id",),
) -> DataFrame:
    """Kept words of every line of a known language: the ``keep`` columns, ``language`` and ``word``, one row per occurrence.

    The folder test is a plain ``IN`` so it is pushed into the Parquet scan.

    All languages are handled in a single scan; cleaning runs once per line
    and the split/explode stays inside whole-stage code generation.
    """
    folders = [p.folder for p in profiles]
    lines = text_scan(articles.where(F.col("folder").isin(*folders)), profiles, keep)
    pieces = lines.select(
        *keep,
        "language",
        F.explode(
            F.split(cleaned_text(F.col("text"), F.col("language"), profiles), f"[{SEPARATOR_CLASS}]")
        ).alias("word"),
    )
    return pieces.where(
        word_is_valid(F.col("word"), F.col("language"), profiles, allow_double_hyphen)
    )


def word_counts(tokens_df: DataFrame) -> DataFrame:
    """Occurrences of every word per language (map-side combined, so hot words stay cheap)."""
    return tokens_df.groupBy("language", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, language: str = "English", k: int = 10, length: int | None = None) -> DataFrame:
    """The ``k`` most common words of ``language`` (optionally of one length).

    Ties go to the smaller word. ``orderBy().limit()`` plans as a distributed
    top-k; the rank is numbered on the ``k`` surviving rows only.
    """
    rows = counts.where(F.col("language") == language)
    if length is not None:
        rows = rows.where(F.length("word") == length)
    top = rows.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def longest_frequent_word(
    counts: DataFrame,
    language: str | None = "Finnish",
    min_count: int = 150,
    strictly_more: bool = True,
) -> DataFrame:
    """The longest word whose count passes the threshold.

    With ``language=None`` counts of the same word are summed across
    languages. Ties go to the greater count, then the smaller word.
    """
    if language is None:
        rows = counts.groupBy("word").agg(F.sum("count").cast("long").alias("count"))
    else:
        rows = counts.where(F.col("language") == language).select("word", "count")
    passes = F.col("count") > min_count if strictly_more else F.col("count") >= min_count
    return (
        rows.where(passes)
        .orderBy(F.length("word").desc(), F.col("count").desc(), F.col("word").asc())
        .limit(1)
    )


def avg_word_length(tokens_df: DataFrame) -> DataFrame:
    """Mean characters per word occurrence and language, rounded to two decimals."""
    return tokens_df.groupBy("language").agg(
        F.round(F.avg(F.length("word")), 2).alias("average_word_length")
    )


def approx_distinct_words(tokens_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per language."""
    return tokens_df.groupBy("language").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    )


def approx_top_words(tokens_df: DataFrame, k: int = 10, capacity: int = 2000) -> DataFrame:
    """Approximate ``k`` most common words per language from a sketch of ``capacity`` counters."""
    top = tokens_df.groupBy("language").agg(F.expr(f"approx_top_k(word, {int(k)}, {int(capacity)})").alias("top"))
    w = Window.partitionBy("language").orderBy(F.col("count").desc(), F.col("item").asc())
    return top.select("language", F.inline("top")).select(
        "language",
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("item").alias("word"),
        F.col("count").cast("long").alias("count_estimate"),
    )


def article_keywords(articles: DataFrame, k: int = 5, profiles=DEFAULT_PROFILES) -> DataFrame:
    """The ``k`` words that best characterise each article: frequent in it, rare in others of its language.

    A word's score is its count in the article times the logarithm of the
    language's articles over those that have the word.
    """
    article = ["language", "article_id"]
    counts = tokens(articles, profiles, keep=("article_id",)).groupBy(*article, "word").agg(F.count("*").alias("count"))
    spread = counts.groupBy("language", "word").agg(F.count("*").alias("d"))
    total = counts.groupBy("language").agg(F.count_distinct("article_id").alias("n"))
    scored = counts.join(spread, ["language", "word"]).join(total, "language")
    scored = scored.withColumn("score", F.round(F.col("count") * F.log(F.col("n") / F.col("d")), 6))
    w = Window.partitionBy(*article).orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*article, "rank", "word", "count", "score")
