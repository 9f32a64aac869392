"""Token alignment, compared with a search over all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm.alignment import BytePairs
from quarry.llm.jobs import tokenizer_alignment

TEXTS = [
    "The quick brown fox isn't unbelievably antidisestablishmentarian.",
    "The quick brown fox isn't unbelievably antidisestablishmentarian.",
    "日本語 é 👨‍👩‍👧  \t x\x85y\r\n\x00 ÄÖ",
    "names of special tokens: <|endoftext|> <s> </s> <unk> <0x41>",
    "a piece that stands for a space: ▁",
    "",
    None,
    " ",
    "\n\n  two  spaces ",
    "aaaa" * 30_000,
]


@pytest.fixture(scope="module")
def folder() -> str:
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def spelled(folder: str, text: str | None) -> list[list[tuple[int, int]]]:
    """(id, end) of each token by both tokenizers, read by the libraries' own means."""
    if not text:
        return [[], []]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    letters |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if chr(c) not in letters)}
    tokens = [
        [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
        [
            (i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
            for i in b.encode(text)
        ],
    ]
    if any(b"".join(piece for _, piece in side) != (" " + text).encode() for side in tokens):
        return [[], []]
    ends = []
    for side in tokens:
        at = 0
        ends.append([(i, at := at + len(piece)) for i, piece in side])
    return ends


def test_groups_and_links(spark, folder, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, link_a string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in tokenizer_alignment(spark, str(tmp_path), folder).collect()}
    sides = [spelled(folder, text) for text in TEXTS]
    links = []
    for a, b in sides:
        ending = {end: j for j, end in b}
        links.append([(i, ending[end]) for i, end in a if end in ending])
    counts = Counter(link for found in links for link in found)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    for i, (a, b) in enumerate(sides):
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        groups, before = [], 0
        for cut in cuts if len(cuts) < 1000 else []:
            groups.append("|".join(",".join(str(k) for k, e in side if before < e <= cut) for side in (a, b)))
            before = cut
        row = got[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(cuts), len(links[i]))
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links[i])
        assert row.count_sum == sum(counts[link] for link in links[i])
        if len(cuts) < 1000:
            assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert got[3].n_a > 0 and got[4].n_a == 0


def test_empty_table(spark, folder, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert tokenizer_alignment(spark, str(tmp_path), folder).count() == 0


def test_unordered_merges_are_refused():
    data = b'{"added_tokens": [], "model": {"vocab": {"a": 0, "ab": 3, "b": 1, "ba": 2}, "merges": ["a b", "b a"]}}'
    with pytest.raises(ValueError, match="merges"):
        BytePairs(data)
