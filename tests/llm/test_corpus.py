"""Scores, scans, mixing, sharding and the pipeline on small made-up rows."""

from __future__ import annotations

import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import decontamination, licenses, lines, mixing, privacy, quality, sharding, simhash, toxicity

WORDS = "lora mena tipo salu denk orva piru nalt gero visu hamo relt".split()


def _text(rng, n, extra=()):
    words = [rng.choice(WORDS) + rng.choice(["", "n", "s", "ta"]) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_toxicity_knows_unseen_spellings():
    # "grobnak" stands for an insult; it is made up for the test.
    rng = random.Random(3)
    rows = [(_text(rng, 80, ["grobnak", "grobnaks"] if i % 2 else ()), i % 2) for i in range(300)]
    model = toxicity.train(*zip(*rows))
    texts = [_text(rng, 400, ["grobnakky"]), _text(rng, 400), None, "", "!?"]
    bad, good, *empty = toxicity.score_texts(texts, model.bucket_scores(), model.offset(), model.passage)
    assert bad > 0.5 > good
    assert empty == [0, 0, 0]
    alone = toxicity.train(["a text"], [1])
    assert toxicity.score_texts(["a text"], alone.bucket_scores(), alone.offset(), alone.passage)[0] < 0.5


def test_quality_prefers_text_like_the_good_rows():
    rng = random.Random(3)
    rows = [(_text(rng, 150) if i % 2 else _text(rng, 150).upper().replace(" ", "!! "), i % 2) for i in range(300)]
    model = quality.train(*zip(*rows))
    good, bad = model.scores([_text(rng, 5000), _text(rng, 5000).upper().replace(" ", "!! ")])
    assert good > 0.7 > bad
    assert all(0 <= s <= 1 for s in model.scores([None, "", "x"]))
    assert quality.train([], []).scores(["x"]) == [0.5]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    sizes = {"a": 30_000, "b": 9_000, "c": 12_000, None: 3_000}
    rows = []
    for source, size in sizes.items():
        while size > 0:
            n = min(size, rng.randrange(1, 900))
            rows.append((len(rows), _text(rng, n), source, 1))
            size -= n
    rows += [(9000, None, "a", 1), (9001, "", None, 1), (9002, "\n ", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, turn int")
    mix = mixing.Mix(docs, block_words=32, shard_blocks=50)
    taken = mix.taken().collect()
    assert len(taken) == len(rows) and all(r.taken <= 2 * r.size for r in taken)
    by = {s: [r for r in taken if rows[[x[0] for x in rows].index(r._id)][2] == s] for s in sizes}
    # 81,000 words by 5 : 2 : 1 : 2 (the source without words has the fourth weight, NULL the fifth), none above twice its size
    targets = {s: rs[0].target for s, rs in by.items()}
    assert sum(targets.values()) == pytest.approx(81_000)
    assert targets[None] == 6_000 and targets["b"] == 18_000 and targets["c"] < 24_000
    for source, own in by.items():
        assert sum(r.taken for r in own) == pytest.approx(targets[source], rel=0.01)
        assert abs(sum(r.taken for r in own) - targets[source]) <= 1
    texts = mix.texts()
    assert texts.columns == docs.columns
    words = {r.doc_id: r.n for r in texts.groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert words == {r._id: r.taken for r in taken if r.taken}
    again = mixing.Mix(docs.repartition(5), block_words=32, shard_blocks=50).taken()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, taken))


def test_slots_of_a_mix_are_made_in_many_tasks_and_never_broadcast(spark):
    docs = spark.createDataFrame([(i, "word " * 5000, "s") for i in range(20)], "doc_id long, text string, source string")
    mix = mixing.Mix(docs, shard_blocks=50)
    slots = mix._slots
    assert "Join" not in slots._jdf.queryExecution().optimizedPlan().toString()
    per_task = [r["count"] for r in slots.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 1173 and max(per_task) < 600  # 782 blocks for all words, 391 for half of them


def _slow_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by their rule: share by weight, cut what is over, share that again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_ = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * w / open_ for s, w in weight.items()}
        over = {s for s in names if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_small_sources_and_repeated_rows_meet_their_targets(spark, seed):
    rows = [(1, "w " * 700, "a")] * 300 + [(2 + i, "w " * 900, "a") for i in range(20)]
    rows += [(100, "w " * 120, "b"), (101, "w " * 200, "c"), (102, "w", "d"), (103, "w " * 90_000, "e"), (104, "w " * 333, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    mix = mixing.Mix(docs, seed=seed)
    taken = mix.taken().collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in taken)
    source_of = {r[0]: r[2] for r in rows}
    for source, target in _slow_targets(sizes).items():
        own = [r for r in taken if source_of[r._id] == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 1
    words = mix.texts().agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == sum(r.taken for r in taken)
    assert mixing.Mix(docs.limit(0)).taken().count() == 0


def test_columns_of_any_name_keep_their_values(spark):
    names = ["_slot", "_own", "_row", "_leaky", "_id", "_doc", "_gone", "copy", "turn", "_words", "_kept", "first_word"]
    docs = spark.createDataFrame([(i, "one two three four five " + "x" * i, "s") for i in range(4)], "doc_id long, text string, source string")
    for name in names:
        docs = docs.withColumn(name, F.lit(name))
    item = spark.createDataFrame([(1, "six seven eight nine ten")], "item_id long, text string")
    gone = spark.createDataFrame([(0, 0)], "doc_id long, line int")
    for out in (
        sharding.with_shard(docs, ["a", "b"]).drop("shard"),
        simhash.keep_one_of_each(docs),
        decontamination.without_leaks(docs, item),
        lines.without_lines(docs, gone),
        mixing.Mix(docs).texts(),
    ):
        found = out.collect()
        assert out.columns == docs.columns and found
        assert all(row[name] == name for row in found for name in names)


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one(n):
    assert sorted(mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 99))) == list(range(n))


def test_benchmark_items_in_long_documents(spark):
    rng = random.Random(8)
    items = [_text(rng, n) for n in (6, 20, 35, 60, 150)] + ["", None, "two words"]
    docs = [_text(rng, 9000) for _ in range(6)] + [None, "", "Two words!"]
    for i in range(5):
        docs[i] = docs[i][:20_000] + " " + items[i].upper() + ", " + docs[i][20_000:]
    docs.append(" ".join(items[3].split()[:30]))
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(50, items[1])], "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    want = {(i, i) for i in range(5)} | {(1, 50), (8, 7)}
    for size in (1_000_000, 40):
        found = decontamination.find_leaks(table, benchmark, block_shingles=size).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
    left = decontamination.without_leaks(table, benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [5, 6, 7, 9]
    assert decontamination.find_leaks(table, benchmark.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, docs[0]), (None, docs[5])], "doc_id long, text string")
    assert [r.text for r in decontamination.without_leaks(nameless, benchmark).collect()] == [docs[5]]


def test_licences_in_any_spelling(spark):
    mit = dict(reversed(licenses.KNOWN))["MIT"]
    docs = [
        "Copyright (c) 2020 A. Writer\n\n" + mit.replace(", ", ",\n").upper(),
        "Some text.\nReleased  under the M.I.T. Licence",
        "x\nReleased under the MIT Licence!\ny",
        "All rights reserved to nobody",
        None,
        "",
    ]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = licenses.find_licenses(table, licenses.known_licenses(spark)).collect()
    assert {tuple(r) for r in found} == {(0, "MIT", True), (2, "MIT", False)}


def test_full_licence_texts_and_headers_inside_documents(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in Path(licenses.__file__).parent.glob("license_texts/*.txt")}
    mit = "MIT License\n\nCopyright (c) 2020 A. Writer\n\n" + dict(reversed(licenses.KNOWN))["MIT"]
    header = (
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance\n'
        "# with the License. You may obtain a copy of the License at\n#\n#   http://www.apache.org/licenses/LICENSE-2.0\n"
    )
    docs = [mit, f"Some words.\n\n{mit}\n\nMore words.", header, mit[:900]]
    wanted = {(0, "MIT", True), (1, "MIT", False), (2, "Apache-2.0", False)}
    for name in ("Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC-BY-SA-4.0"):
        wanted.add((len(docs), name, False))
        docs.append(f"Some words.\n\n{texts[name]}\n\nMore words.")
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = {tuple(r) for r in licenses.find_licenses(table, licenses.known_licenses(spark)).collect()}
    assert wanted <= found
    assert not [f for f in found if f[0] == 3]


def test_shards_have_equal_shares_and_stay_put(spark):
    names = [f"s{i}" for i in range(7)]
    owner = sharding.lookup_table(names, 1009)
    assert max(np.bincount(owner)) - min(np.bincount(owner)) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(owner, fewer) if a != 6) < 250
    docs = spark.createDataFrame([(i, "t") for i in range(500)] + [(None, "t"), (None, None)], "doc_id long, text string")
    placed = sharding.with_shard(docs, names).collect()
    assert len(placed) == 502 and {r["shard"] for r in placed} == set(names)
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.lookup_table(wrong)


def _personal(text):
    spans = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([ -]?[0-9])+"),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits)))
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                spans.append((kind, *m.span()))
    return spans


def test_personal_data_spans(spark):
    # Addresses and numbers are made up for the test.
    rng = random.Random(2)
    texts = [
        None,
        "",
        "a@b.c_x@d.com@e.f 1.2.3.4.5.6.7.8 999.1.1.1.2 é𝒳 +1 (555) 010-9999 4111 1111 1111 1111 4111-1111-1111-1111-1",
        "x" * 30_000 + "@",
        "+1 2 3 4 5 6 7 8 " * 400,
    ] + ["".join(rng.choice("ab1205.@-+ ()_%é\n") for _ in range(400)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s)[:3] for s in r.base] for r in privacy.find_personal_data(docs).collect()}
    assert found == {i: _personal(t) for i, t in enumerate(texts)}


def test_terms_that_reveal_an_address_are_found_and_removed(spark):
    # The name and the address are made up for the test.
    rng = random.Random(2)
    texts = [f"{_text(rng, 5)}\nwrite to Zorblax at z@mail.example {_text(rng, 3)}" for _ in range(5)]
    texts += ["write to us at once " + _text(rng, 9) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = privacy.find_personal_data(docs).where("size(base) > 0")
    for row in found.collect():
        assert {s.value for s in row.terms} == {"Zorblax"}
        assert all(texts[row.doc_id][s.start : s.end] == s.value for s in row.base + row.terms)
    clean = found.join(docs, "doc_id").select(privacy.redacted(F.col("text"), F.concat("base", "terms")).alias("t"))
    for row in clean.collect():
        assert "write to  at [EMAIL] " in row.t


def _terms_beside_addresses(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [s.value for s in r.terms] for r in privacy.find_personal_data(docs).where("size(base) > 0").collect()}


def test_a_name_beside_an_address_that_occurs_once(spark):
    # The name and the address are made up for the test.
    rng = random.Random(2)
    texts = ["write to Zorblax at z@mail.example"] + ["write to us at once " + _text(rng, 9) for _ in range(400)]
    assert _terms_beside_addresses(spark, texts) == {0: ["Zorblax"]}


def test_names_that_an_address_spells_or_that_stand_on_the_next_line(spark):
    # The names and the address are made up for the test.
    rng = random.Random(2)
    texts = ["write to us\nQuillon\nZorba Smythe, zorba.smythe@mail.example\nat once"]
    texts += ["write to us at once " + _text(rng, 9) for _ in range(400)]
    assert _terms_beside_addresses(spark, texts) == {0: ["Quillon", "Zorba", "Smythe"]}


def test_names_far_from_an_address_are_found_everywhere_in_its_texts(spark):
    # The name and the address are made up for the test.
    rng = random.Random(2)
    far = "\n".join(_text(rng, 5) for _ in range(4))
    texts = [f"Zorblax {_text(rng, 3)}\n{far}\nwrite to z@mail.example\n{far}\n{_text(rng, 3)} zorblax" for _ in range(30)]
    texts += ["write to us at once " + _text(rng, 9) for _ in range(4000)]
    assert _terms_beside_addresses(spark, texts) == {i: ["Zorblax", "zorblax"] for i in range(30)}


def test_names_are_found_and_rare_words_left_alone(spark):
    # The names, the rare words and the addresses are made up for the test. Every one of them occurs once.
    rng = random.Random(4)
    fresh = lambda: "".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(5))
    names, rare = ([fresh() for _ in range(60)] for _ in range(2))
    texts = [f"{_text(rng, 4)} {w} {n.title()} {fresh()[:3]}{i}@mail.example {_text(rng, 4)}" for i, (n, w) in enumerate(zip(names, rare))]
    texts += [f"{_text(rng, 9).capitalize()}\n{fresh()} {_text(rng, 9)}" for _ in range(1500)]
    found = {v.lower() for values in _terms_beside_addresses(spark, texts).values() for v in values}
    assert len(found & set(names)) >= 55
    assert len(found & set(rare)) <= 5


def test_copies_do_not_hide_a_name(spark):
    # The name and the address are made up for the test.
    rng = random.Random(2)
    texts = ["write to Zorblax at z@mail.example"] * 50 + ["write to us at once " + _text(rng, 9) for _ in range(900)]
    assert _terms_beside_addresses(spark, texts) == {i: ["Zorblax"] for i in range(50)}


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    # "grobnak" stands for an insult; it is made up for the test.
    rng = random.Random(6)
    rows = [(i, _text(rng, 120, ["grobnak"] * 4 if i % 3 == 0 else ()), "en", f"s{i % 4}", 0) for i in range(150)]
    rows += [(200, rows[1][1], None, None, None), (201, None, "en", "s1", 0), (202, "", "en", "s1", 0), rows[2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("score", F.lit("x")).withColumn("component_id", F.lit("y"))
    item = " ".join(rows[4][1].split()[20:60])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard"]
    ids = {r.doc_id for r in out.collect()}
    assert not ids & {0, 3, 6, 147, 4, 200, 202} and len(ids) > 60
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
