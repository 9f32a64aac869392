"""Quality rules: counts against plain Python, and robust distances against all subsets of a small group."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from quarry.llm.rules import COUNTS, _distance, _least_determinant, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, distance string"


def counted(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def prose(rng: random.Random, n: int) -> str:
    """Made-up sentences of made-up words."""
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(60, 600)) for _ in range(80)]
    junk = [" ".join("#$% &|<> " + w for w in prose(rng, 100).split()), "x" * 4000 + " " + "verylongword" * 40 + (" " + "y" * 90) * 60]
    odd = [None, "", " \n\t\n", "a b", "a b c", "a b c a b c", "a a a a", "same line\n\nsame line\n same line\r\nx\x0by", "no way " * 50_000, "é ü  ß " + prose(rng, 60)]
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 2}", "clash") for i, t in enumerate(texts + junk + odd + texts[:3])]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    return [(text, found[i]) for i, text, *_ in rows]


def test_counts_and_fixed_rules(judged):
    for text, row in judged:
        if len(text or "") < 100_000:
            assert tuple(row[c] for c in COUNTS) == counted(text)
        else:
            assert row.n_words == row.n_repeat_words == 100_000
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert row.kept is not None and not (row.base_failed and row.kept)


def test_prose_stays_and_junk_goes(judged):
    assert all(row.kept for _, row in judged[:80])
    assert not any(row.base_failed or row.kept for _, row in judged[80:81])
    assert not judged[81][1].kept


def test_no_rows_or_only_failing_rows(spark):
    assert quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
    short = spark.createDataFrame([(1, "too short", None, None, "")], SCHEMA)
    assert [(r.base_failed, r.kept) for r in quality_rules(short).collect()] == [(True, False)]


def test_least_determinant_of_all_subsets(spark):
    rng = np.random.default_rng(2)
    groups = {g: np.vstack([rng.normal(g, [1, 3], (9, 2)), rng.normal(20, 4, (3, 2))]) for g in range(4)}
    rows = spark.createDataFrame([(g, *map(float, x)) for g, xs in groups.items() for x in xs], "group int, x0 double, x1 double")
    found = _least_determinant(rows, [0.1, 0.1], 0.75, 4, {})
    got = {}
    for r in rows.join(found, "group").withColumn("d", _distance(2)).collect():
        got.setdefault(r.group, {})[r.x0] = r.d
    for g, xs in groups.items():
        covariance = lambda part: np.cov(part.T, bias=True) + 0.01 * np.eye(2)
        best = min((xs[list(c)] for c in itertools.combinations(range(12), 9)), key=lambda part: np.linalg.det(covariance(part)))
        off = xs - best.mean(0)
        wanted = (off @ np.linalg.inv(covariance(best)) * off).sum(1)
        assert [got[g][x] for x in xs[:, 0]] == pytest.approx(list(wanted), rel=1e-9)
