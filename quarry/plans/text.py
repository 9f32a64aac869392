"""Text jobs over the ``article_lines`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import search, text
from quarry.sources.tables import REQUESTS_SCHEMA, read_table, read_typed


def _tokens(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return text.tokens(read_typed(spark, data_dir, "article_lines"), **kw)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_counts(_tokens(spark, data_dir))


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.text_scan(read_typed(spark, data_dir, "article_lines"))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir)


def text_tokens_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir, allow_double_hyphen=False)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_words(_counts(spark, data_dir), language="English", k=10)


def top_words_of_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_words(_counts(spark, data_dir), language="Finnish", k=5, length=5)


def longest_frequent_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.longest_frequent_word(
        _counts(spark, data_dir), language="Finnish", min_count=150, strictly_more=True
    )


def longest_frequent_word_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.longest_frequent_word(
        _counts(spark, data_dir), language=None, min_count=150, strictly_more=False
    )


def avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.avg_word_length(_tokens(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.approx_distinct_words(_tokens(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.approx_top_words(_tokens(spark, data_dir), k=10)


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.article_keywords(read_typed(spark, data_dir, "article_lines"))


def article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten English articles that match each benchmark text best."""
    index = search.postings(read_typed(spark, data_dir, "article_lines"))
    return search.search(index, read_table(spark, data_dir, "benchmark", REQUESTS_SCHEMA), 10)


def article_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring words of each language that occur together more often than by chance."""
    return search.phrases(search.neighbours(read_typed(spark, data_dir, "article_lines")))
