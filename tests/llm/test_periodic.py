"""Periodic runs of words, compared with a search of every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from quarry.llm.jobs import longest_runs
from quarry.llm.periodic import periodic_runs, runs


def every_period(words: list, least_words: int = 6) -> list[tuple[int, int, int]]:
    """All (start, length, period), found by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(least_words, 4 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(80))]
    phrase = [rng.randrange(3) for _ in range(rng.randint(1, 15))]
    at = rng.randint(0, len(words))
    return words[:at] + (phrase * 20)[: rng.randrange(90)] + words[at:]


def test_runs_equal_those_of_every_period():
    rng = random.Random(7)
    for _ in range(1500):
        words = made_up_words(rng)
        assert list(zip(*[c.tolist() for c in runs(np.array(words, np.int64))])) == every_period(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    made = [" ".join(f"w{w}" for w in made_up_words(rng)) for _ in range(60)]
    odd = [None, "", " \t\n ", "one", "no " * 5, "no " * 6, "\x0bé é\té é é é é é é é é\r", "a b\n" * 9 + "c", "a b " * 40_000]
    return made + odd + ["a b\n" * 9 + "c"]  # equal texts must not join up


def test_texts_searched_together_in_any_portion(spark, texts):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(1)
    for portion in (50, 1_000_000):
        got = {r.doc_id: r.r for r in docs.select("doc_id", periodic_runs("text", portion=portion).alias("r")).collect()}
        for i, text in enumerate(texts):
            words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
            # The longest text is all one run; trying its periods one by one would take too long.
            wanted = every_period(words) if len(words) < 1000 else [(0, len(words), 2)]
            assert [tuple(r) for r in got[i].runs] == wanted
            dropped = {j for start, length, period in wanted for j in range(start + period, start + length)}
            assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)


def test_longest_runs_and_digests(spark):
    rows = [(1, "x a a a a a a b b b b b b"), (2, "a b c"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first, none, null = longest_runs(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 1, 6, 1, 6000)  # equally long: the first one
    assert first.runs_sha256 == hashlib.sha256(b"1,6,1\n7,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"x a b").hexdigest()
    assert tuple(none)[1:6] == (0, None, None, None, None) == tuple(null)[1:6]
    assert none.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert null.runs_sha256 == null.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert longest_runs(docs.limit(0)).count() == 0
