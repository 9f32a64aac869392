"""Find licence texts and notices in documents by digests of their canonical form."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NO_WARRANTY = (
    "THE SOFTWARE IS PROVIDED 'AS IS', WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
#: Licence identifiers with customary notices and headers, beside the full texts in ``license_texts``. Each text is matched as a whole.
KNOWN = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the 'Software'), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software.\n\n" + _NO_WARRANTY,
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the 'License'); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
] + [
    (
        name,
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
        f"License as published by the Free Software Foundation; either version {version} of the License, or (at your "
        "option) any later version.",
    )
    for name, work, kind, version in [
        ("GPL-2.0", "program", "General", "2"),
        ("GPL-3.0", "program", "General", "3"),
        ("LGPL-2.1", "library", "Lesser General", "2.1"),
        ("LGPL-3.0", "library", "Lesser General", "3"),
    ]
]
#: Lines that only name the licence that follows.
_TITLE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:the )?(?:mit|isc|apache|(?:simplified |new )?bsd(?: [23]-clause)?|gnu (?:lesser |library )?general public"
    r"|mozilla public)(?: \"[a-z ]+\")? licen[cs]e(?: \([a-z0-9 .-]+\))?[^\p{L}\p{N}\n]*$"
)
#: Spellings that licence texts use for the same word, after lower-casing and without punctuation.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "per cent": "percent",
    "https": "http",
}


def canonical(text: str | Column) -> Column:
    """Lower-case words and line feeds only, without copyright and title lines, and with one spelling for each word."""
    plain = F.lower(text)
    unclaimed = F.regexp_replace(plain, r"(?m)^[^\p{L}\p{N}\n©]*(?:©|copyright (?:©|\(c\)|[0-9])).*$", "")
    untitled = F.regexp_replace(unclaimed, _TITLE, "")
    words = F.regexp_replace(untitled, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(other), F.lit(usual))
    return words


def _flat(words: Column) -> Column:
    return F.trim(F.regexp_replace(words, r"[ \n]+", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in texts as a table (license, text): notices, full texts, and their terms without preamble and appendix."""
    known = list(KNOWN)
    for file in sorted(files("quarry.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        known.append((name, text))
        terms = re.search(r"\n[^\n]*TERMS AND CONDITIONS[^\n]*\n(.*?)\n[^\n]*END OF TERMS AND CONDITIONS", text, re.S)
        if terms:
            known.append((name, terms[1]))
    rows = F.array(*[F.struct(F.lit(i).alias("license"), F.lit(t).alias("text")) for i, t in known])
    return spark.range(1).select(F.inline(rows))


def _paragraphs(words: Column) -> Column:
    """Digests of the paragraphs that have words."""
    flat = F.transform(F.split(words, r"\n ?\n[ \n]*"), _flat)
    return F.transform(F.filter(flat, lambda b: b != ""), F.md5)


def _holds(digests: Column, run: Column) -> Column:
    """Whether ``run`` stands in ``digests``, in order and without a gap."""
    starts = F.sequence(F.lit(1), F.size(digests) - F.size(run) + 1)
    whole = F.exists(starts, lambda i: (F.element_at(digests, i) == run[0]) & (F.slice(digests, i, F.size(run)) == run))
    return F.when((F.size(digests) >= F.size(run)) & F.array_contains(digests, run[0]), whole).otherwise(False)


def find_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence in it: (id, license, whole).

    A licence is found when the document's whole text, a run of its paragraphs
    or one of its lines has the same canonical form as a text of ``licenses``
    (license, text). ``whole`` is true if the document is nothing but that text. NULL texts,
    and texts without words, hold no licence. Rows equal in id are reported as one document.
    """
    digests = licenses.select("license", F.md5(_flat(canonical("text"))).alias("digest")).where(
        F.length(_flat(canonical("text"))) > 0
    )
    words = docs.select(F.col(id_col).alias("_id"), canonical(F.col(text_col)).alias("_words"))
    blocks = F.when(F.col("_words").rlike(r"\n ?\n"), F.split("_words", r"\n ?\n[ \n]*")).otherwise(F.array())
    parts = words.select(
        "_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(True).alias("whole"), F.md5(_flat(F.col("_words"))).alias("digest"))),
                F.transform(blocks, lambda b: F.struct(F.lit(False).alias("whole"), F.md5(_flat(b)).alias("digest"))),
                F.transform(
                    F.split("_words", "\n"),
                    lambda b: F.struct(F.lit(False).alias("whole"), F.md5(F.trim(b)).alias("digest")),
                ),
            )
        ).alias("part"),
    ).select("_id", "part.whole", "part.digest")
    single = parts.join(F.broadcast(digests.distinct()), "digest").select("_id", "license", "whole")
    long = licenses.select("license", _paragraphs(canonical("text")).alias("run")).where(F.size("run") > 1).distinct()
    runs = long.agg(F.collect_list(F.struct("license", "run")).alias("_known"))
    several = (
        words.where(F.col("_words").rlike(r"\n ?\n"))
        .select("_id", _paragraphs(F.col("_words")).alias("_digests"))
        .crossJoin(F.broadcast(runs))
        .select("_id", F.explode(F.filter("_known", lambda k: _holds(F.col("_digests"), k["run"]))).alias("k"))
        .select("_id", "k.license", F.lit(False).alias("whole"))
    )
    found = single.unionByName(several).groupBy("_id", "license").agg(F.max("whole").alias("whole"))
    return found.select(F.col("_id").alias(id_col), "license", "whole")
