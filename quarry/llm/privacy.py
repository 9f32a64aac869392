"""Find personal data, and the terms that give it away, and take both out of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed, scratch_path

#: In result order. The patterns never go back over what they have read, so they take linear time and little stack.
KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    # A match starts where a run of name characters does, or where the last match ended.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be worth trying.
_HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_TERM = r"[\p{L}\p{N}]+"
_SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
        "term": F.lit(True),
    }[kind]


def _matches(kind: str, text: Column, pattern: Column) -> Column:
    """Spans of all valid matches. What lies between matches, and the matches, add up to positions."""
    parts = F.arrays_zip(
        F.call_function("split", text, pattern, F.lit(-1)).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
    )

    def step(done: Column, part: Column) -> Column:
        match = part["match"]
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(match), F.lit(0))
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match.alias("value")))
        kept = F.when(match.isNotNull() & _valid(kind, match), F.concat(done["spans"], span.cast(_SPAN)))
        return F.struct(end.cast("bigint").alias("at"), kept.otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(parts, begin, step, lambda done: done["spans"])


def personal_data(text: Column) -> Column:
    """Spans (kind, start, end, value) of e-mail and IP addresses, card and phone numbers, by kind and start.

    Positions count code points from 0; the end is exclusive. Matches that fail a kind's check are skipped.
    """
    none = F.array().cast(_SPAN)
    return F.concat(
        *[F.when(text.rlike(_HINTS[k]), _matches(k, text, F.lit(PATTERNS[k]))).otherwise(none) for k in KINDS]
    )


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of each span, so that all other positions stay."""

    def blank(done: Column, span: Column) -> Column:
        size = (span["end"] - span["start"]).cast("int")
        return F.overlay(done, F.repeat(F.lit(" "), size), span["start"].cast("int") + 1, size)

    return F.aggregate(spans, text, blank)


def _holders(found: DataFrame) -> DataFrame:
    """(_row, copies, text, spans, values): each different text with personal data, which is blanked in ``text``.

    ``values`` are structs (value, close): the data in lower case, and the three words before it.
    """
    some = found.where(F.size("spans") > 0).groupBy("_row").agg(
        F.count("*").alias("copies"), F.first("text").alias("text"), F.first("spans").alias("spans")
    )

    def value(span: Column) -> Column:
        start = span["start"].cast("int")
        before = F.substring("text", F.greatest(start - 79, F.lit(1)), F.least(start, F.lit(80)))
        words = F.regexp_extract_all(F.lower(before), F.lit(_TERM), F.lit(0))
        return F.struct(F.lower(span["value"]).alias("value"), F.slice(F.reverse(words), 1, 3).alias("close"))

    with_values = some.withColumn("values", F.array_distinct(F.transform("spans", value)))
    return with_values.withColumn("text", _blanked(F.col("text"), F.col("spans")))


def _terms(line: str) -> Column:
    """Rows (term, capital) for the different words of a line: in lower case, and whether the line has it with a capital."""
    words = F.regexp_extract_all(line, F.lit(_TERM), F.lit(0))
    return F.inline(
        F.array_distinct(F.transform(words, lambda w: F.struct(F.lower(w).alias("term"), (F.lower(w) != w).alias("capital"))))
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` from a compressed table in the session's shared folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _capital_shares(counts: DataFrame, column: str) -> dict[bool, float]:
    """Share of words with and without a capital, each counted half a time more."""
    found = {r.capital: r.n for r in counts.groupBy("capital").agg(F.sum(column).alias("n")).collect()}
    return {capital: (found.get(capital, 0) + 0.5) / (sum(found.values()) + 1) for capital in (True, False)}


def revealing_terms(
    docs: DataFrame, holders: DataFrame, total: int, text_col: str, least: float, doubt: float
) -> DataFrame:
    """Pairs (value, term) where the term tells nearly as much as the protected value itself.

    Every word of a text that has the value may be such a term, however far away it stands. A term's
    disclosure is its pointwise mutual information with the texts of the value, as a share of the value's own
    information; it must reach ``least``. All counts are of lines among the ``total`` lines of ``docs``, so a line counts
    once for each of the ``copies`` of its text in ``holders``.

    One meeting of a rare word and a rare value may be chance. So a term is taken to occur ``doubt`` times more, away from
    the value, but less if its form is typical of its place: ``doubt`` is divided by how much more frequent words with (or
    without) a capital are just before any value, or else elsewhere in its text, than in the whole corpus. That finds a name that is met once, and
    leaves other rare words alone until they have met the value again and again. A term of four letters or more that the value itself
    spells needs no such evidence.
    """
    lines_held = holders.select("copies", "values", F.explode(F.split("text", "\n")).alias("line"))
    met = lines_held.select("copies", "values", _terms("line")).select("term", "capital", "copies", F.inline("values"))
    is_close = F.max(F.array_contains("close", F.col("term")))
    together = checkpointed(
        met.groupBy("value", "term", "capital").agg(F.sum("copies").alias("both"), is_close.alias("is_close"))
    )
    # Words are counted within each task before they are shuffled.
    lines = docs.select(F.explode(F.split(text_col, "\n")).alias("line"))
    spread = _written(lines.select(_terms("line")).groupBy("term", "capital").agg(F.count("*").alias("n_term")), "words")
    everywhere = _capital_shares(spread, "n_term")
    unseen = F.lit(doubt)
    for close in (True, False):
        near = _capital_shares(together.where(F.col("is_close") == close), "both")
        for capital in (True, False):
            here = (F.col("is_close") == close) & (F.col("capital") == capital)
            unseen = F.when(here, doubt * everywhere[capital] / near[capital]).otherwise(unseen)
    spelled = F.col("value").contains(F.col("term")) & (F.length("term") >= 4)
    unseen = F.when(spelled, F.least(unseen, F.lit(0.5))).otherwise(unseen)

    texts = holders.select("_row", F.col("copies") * F.size(F.split("text", "\n")), F.explode("values.value")).toDF("_row", "n", "value")
    values = texts.distinct().groupBy("value").agg(F.sum("n").alias("n_value"))
    own = F.log(F.lit(float(total)) / F.col("n_value"))
    shared = own - F.log((F.col("n_term") + unseen) / F.col("both"))
    return (
        together.join(spread, ["term", "capital"])
        .join(values, "value")
        .where(F.try_divide(shared, own) >= least)
        .select("value", "term")
        .distinct()
    )


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least: float = 0.9,
    doubt: float = 6.0,
) -> DataFrame:
    """One row per row of ``docs``: (id, base, terms), two lists of spans (kind, start, end, value).

    ``base`` has the personal data itself (see ``personal_data``), ``terms`` the
    words anywhere in the text that reveal it by the corpus's own statistics (see
    ``revealing_terms``). NULL and empty texts have none. Rows with equal texts get equal spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = _written(
        docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_row"), text.alias("text"))
        .withColumn("spans", personal_data(F.col("text")))
        .withColumn("lines", F.size(F.split("text", "\n")))
        .withColumn("text", F.when(F.size("spans") > 0, F.col("text"))),
        "personal-data",
    )
    holders = _written(_holders(found), "holders")
    total = found.agg(F.sum("lines")).first()[0] or 0
    pairs = revealing_terms(docs, holders, total, text_col, least, doubt)
    # One list for each value, so that a text's values are shuffled once and not for each term.
    listed = pairs.groupBy("value").agg(F.collect_set("term").alias("terms"))
    owned = holders.select("_row", F.explode("values.value").alias("value")).distinct().join(listed, "value")
    asked = owned.groupBy("_row").agg(F.array_join(F.array_distinct(F.flatten(F.collect_list("terms"))), "|").alias("any"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("any"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = holders.join(asked, "_row").select("_row", _matches("term", F.col("text"), pattern).alias("terms"))
    return found.join(terms, "_row", "left").select(
        F.col("_id").alias(id_col), F.col("spans").alias("base"), F.coalesce("terms", F.array().cast(_SPAN)).alias("terms")
    )


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced: personal data and numbers by their kind in brackets, other terms by nothing.

    Where spans overlap, the first one's label stands for what it covers.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])))
    ends = F.transform(ordered, lambda s: s["end"])
    size = F.length(text)

    def reached(i: Column) -> Column:
        return F.when(i > 0, F.array_max(F.slice(ends, F.lit(1), i))).otherwise(F.lit(0)).cast("int")

    def piece(span: Column, i: Column) -> Column:
        number = (span["kind"] == "term") & span["value"].rlike("^[0-9]+$")
        label = F.when(number, "[NUMBER]").when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        gap = F.greatest(F.lit(0), span["start"].cast("int") - reached(i))
        return F.concat(F.substring(text, reached(i) + 1, gap), F.when(span["end"] > reached(i), label).otherwise(""))

    rest = F.substring(text, reached(F.size(ends)) + 1, size)
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(ordered, piece), ""), rest)).otherwise(text)
