"""Ranked search in articles, and phrases of neighbouring words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.words import DEFAULT_PROFILES, SEPARATOR_CLASS, cleaned_text, word_is_valid
from quarry.operators.text import text_scan, tokens
from quarry.session import checkpointed


def postings(articles: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """An inverted index (word, article_id, weight) of English articles, all lines of an article together.

    The weight is the word's BM25 score: it grows with the word's count in the
    article, and falls with the article's length and the number of articles that have the word.
    """
    english = articles.where(F.col("folder") == "en")
    counts = checkpointed(tokens(english, keep=("article_id",)).groupBy("article_id", "word").agg(F.count("*").alias("f")))
    lengths = counts.groupBy("article_id").agg(F.sum("f").alias("size"))
    n_articles, mean = lengths.agg(F.count("*"), F.avg("size")).first()
    spread = counts.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(n_articles) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    often = F.col("f") * (k1 + 1) / (F.col("f") + k1 * (1 - b + b * F.col("size") / F.lit(mean or 1.0)))
    return counts.join(lengths, "article_id").join(spread, "word").select("word", "article_id", (rarity * often).alias("weight"))


def search(index: DataFrame, requests: DataFrame, k: int = 10, scores_per_task: int = 500_000, few_words: int = 200_000) -> DataFrame:
    """The ``k`` articles that match each request best: (item_id, rank, article_id, score).

    ``requests`` has ``item_id`` and ``text``; a word counts once, also if several rows share an id. Scores are rounded to six
    decimals and ties go to the smaller article. Articles that share no word with a request are not listed.

    The postings of the requests' words are dealt out by article, into so many parts that a task adds up about
    ``scores_per_task`` scores of whole articles at most, however many articles there are. Up to ``few_words`` words of requests
    are sent to all tasks.
    """
    asked = tokens(requests.select("item_id", "text", F.lit("en").alias("folder")), keep=("item_id",)).select("item_id", "word")
    asked = checkpointed(asked.distinct())
    few = asked.count() <= few_words
    useful = checkpointed(index.join(asked.select("word").distinct(), "word", "left_semi"))
    n_items = asked.select("item_id").distinct().count()
    n_articles = useful.agg(F.approx_count_distinct("article_id")).first()[0]
    parts = max(1, math.ceil(n_items * n_articles / scores_per_task))
    dealt = useful.repartition(parts, "article_id").join(F.broadcast(asked) if few else asked, "word")
    scores = dealt.groupBy("item_id", "article_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "article_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "article_id", "score")


def neighbours(articles: DataFrame, profiles=DEFAULT_PROFILES) -> DataFrame:
    """How often each word is followed by another in a line: (language, word, next_word, count).

    Pieces that are no words are skipped; pairs never cross lines.
    """
    lines = text_scan(articles.where(F.col("folder").isin(*[p.folder for p in profiles])), profiles)
    pieces = F.split(cleaned_text(F.col("text"), F.col("language"), profiles), f"[{SEPARATOR_CLASS}]")
    words = lines.select("language", F.filter(pieces, lambda w: word_is_valid(w, F.col("language"), profiles)).alias("words"))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = words.select("language", F.inline(F.arrays_zip(F.col("words").alias("word"), following.alias("next_word"))))
    return pairs.where("next_word is not null").groupBy("language", "word", "next_word").agg(F.count("*").alias("count"))


def _surprise(cell: Column, row: Column, column: Column, total: Column) -> Column:
    return F.when(cell > 0, cell * F.log(cell * total / row / column)).otherwise(0.0)


def phrases(pair_counts: DataFrame, least_count: int = 2, least_score: float = 10.83) -> DataFrame:
    """Neighbouring words that occur together more often than by chance: (language, word, next_word, count, score).

    ``score`` is the log-likelihood ratio of the pair's two-by-two table; 10.83 is exceeded by chance once in a thousand pairs.
    All pairs of ``neighbours`` count in the totals, also those that are too rare to be listed.
    """
    pair_counts = checkpointed(pair_counts)
    first = pair_counts.groupBy("language", "word").agg(F.sum("count").cast("double").alias("r"))
    second = pair_counts.groupBy("language", "next_word").agg(F.sum("count").cast("double").alias("c"))
    total = pair_counts.groupBy("language").agg(F.sum("count").cast("double").alias("n"))
    known = (
        pair_counts.where(F.col("count") >= least_count)
        .join(first, ["language", "word"])
        .join(second, ["language", "next_word"])
        .join(F.broadcast(total), "language")  # one row for each language
    )
    o, r, c, n = F.col("count").cast("double"), F.col("r"), F.col("c"), F.col("n")
    cells = [(o, r, c), (r - o, r, n - c), (c - o, n - r, c), (n - r - c + o, n - r, n - c)]
    score = 2 * sum((_surprise(cell, row, column, n) for cell, row, column in cells), F.lit(0.0))
    scored = known.where(o * n > r * c).withColumn("score", score)
    return scored.where(F.col("score") >= least_score).select("language", "word", "next_word", "count", "score")
