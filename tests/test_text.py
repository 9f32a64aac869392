"""Text operators: cleaning rules on made-up lines, sketches and SQL checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import text, text_sql
from quarry.plans import text as plans
from quarry.sources.tables import ARTICLE_LINES_SCHEMA

from .conftest import duck_rows, rows_of


@pytest.fixture(scope="module")
def articles(spark):
    lines = [
        (1, "en", "f", 1, 1, "Don't  stop\tnow, I said: a Wiki-page!\r"),
        (2, "en", "f", 1, 2, "co--op -lead trail- x  B é Ïa"),
        (3, "fi", "g", 2, 1, "Hyvää päivää wikipedia Öljy ja y\r\nÅland"),
        (4, "fi", "g", 2, 2, ""),
        (5, "xx", "h", 3, 1, "ignored folder"),
    ]
    return spark.createDataFrame(lines, ARTICLE_LINES_SCHEMA)


def test_tokens_rules(articles):
    got = [(r.line_id, r.word) for r in text.tokens(articles).orderBy("line_id").collect()]
    by_line = {}
    for line_id, w in got:
        by_line.setdefault(line_id, []).append(w)
    # apostrophe deleted, tab joins neighbours, punctuation deleted, 'a' and 'i' kept
    assert by_line[1] == ["dont", "stopnow", "i", "said", "a", "wiki-page"]
    # double hyphen kept, edge hyphens rejected, one-letter 'x' and 'b' rejected, é vanishes
    assert by_line[2] == ["co--op", "a"]
    # Finnish keeps å, ä, ö, drops 'wiki' words and one-letter words; CR/LF split
    assert by_line[3] == ["hyvää", "päivää", "öljy", "ja", "åland"]
    assert 4 not in by_line and 5 not in by_line


def test_strict_drops_double_hyphen(articles):
    words = [r.word for r in text.tokens(articles, allow_double_hyphen=False).collect()]
    assert "co--op" not in words


def test_counts_sum_to_tokens(spark, sf001):
    tokens = plans.text_tokens(spark, sf001)
    counts = plans.word_counts(spark, sf001)
    n_tokens = {r.language: r["count"] for r in tokens.groupBy("language").count().collect()}
    n_counts = {r.language: r.s for r in counts.groupBy("language").agg(F.sum("count").alias("s")).collect()}
    assert n_tokens == n_counts


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.language: r.n for r in plans.text_tokens(spark, sf001).groupBy("language").agg(F.countDistinct("word").alias("n")).collect()}
    for r in plans.approx_distinct_words(spark, sf001).collect():
        assert abs(r.distinct_words - exact[r.language]) <= 0.05 * exact[r.language]


def test_approx_top_words_bounds(spark, sf001):
    counts = plans.word_counts(spark, sf001).collect()
    approx = plans.approx_top_words(spark, sf001).collect()
    for language in ("English", "Finnish"):
        exact = {r.word: r["count"] for r in counts if r.language == language}
        total = sum(exact.values())
        tenth = sorted(exact.values(), reverse=True)[9]
        listed = [r for r in approx if r.language == language]
        assert [r.rank for r in listed] == list(range(1, 11))
        for r in listed:
            assert abs(r.count_estimate - exact[r.word]) <= 0.001 * total
            assert exact[r.word] >= tenth - 0.002 * total
        names = {r.word for r in listed}
        for w, c in exact.items():
            if c > tenth + 0.002 * total:
                assert w in names


def test_sketch_capacity_bound(spark, articles):
    # As long as all words fit the sketch, its counts are exact.
    tokens = text.tokens(articles)
    exact = {(r.language, r.word): r["count"] for r in text.word_counts(tokens).collect()}
    for r in text.approx_top_words(tokens, k=3, capacity=1000).collect():
        assert r.count_estimate == exact[(r.language, r.word)]


@pytest.mark.parametrize(
    "name",
    [
        "text_scan", "text_tokens", "text_tokens_strict", "word_counts", "top_words",
        "top_words_of_length", "longest_frequent_word", "longest_frequent_word_all", "avg_word_length",
    ],
)
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(getattr(plans, name)(spark, sf001))
    assert got == duck_rows(sf001, getattr(text_sql, name.upper() + "_SQL"))
