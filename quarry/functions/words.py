"""Word cleaning rules per language, as column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LanguageProfile:
    """How words of one language are cleaned and validated.

    ``letters`` is the body of a regex character class of kept letters; the
    hyphen is always kept. A word of one character is kept only if listed in
    ``one_letter_words``; a word containing any of ``banned_substrings`` is
    dropped.
    """

    folder: str
    language: str
    letters: str
    one_letter_words: tuple[str, ...] = ()
    banned_substrings: tuple[str, ...] = ()


# English keeps a-z and allows the one-letter words "a" and "i".
ENGLISH = LanguageProfile("en", "English", "a-z", ("a", "i"))
# Finnish keeps a-z plus å, ä, ö, allows no one-letter word and drops words containing "wiki".
FINNISH = LanguageProfile("fi", "Finnish", "a-zåäö", (), ("wiki",))

DEFAULT_PROFILES = (ENGLISH, FINNISH)

# Pieces are separated by space, carriage return and line feed; a tab is not a separator.
SEPARATOR_CLASS = r" \r\n"


def language_of(folder: Column, profiles=DEFAULT_PROFILES) -> Column:
    """Language name of a folder code, NULL for an unknown folder."""
    expr = None
    for p in profiles:
        expr = (F.when if expr is None else expr.when)(folder == p.folder, F.lit(p.language))
    return expr


def cleaned_text(text: Column, language: Column, profiles=DEFAULT_PROFILES) -> Column:
    """Lower-case a whole line and delete every character that is neither a
    letter of the language, a hyphen, nor a separator.

    Deleting per character commutes with splitting at separators, so the line
    is cleaned once instead of once per word.
    """
    lowered = F.lower(text)
    expr = None
    for p in profiles:
        cleaned = F.regexp_replace(lowered, f"[^{p.letters}{SEPARATOR_CLASS}-]", "")
        expr = (F.when if expr is None else expr.when)(language == p.language, cleaned)
    return expr


def word_is_valid(
    word: Column, language: Column, profiles=DEFAULT_PROFILES, allow_double_hyphen: bool = True
) -> Column:
    """Validation of a cleaned word for its language."""
    base = (word != "") & ~word.startswith("-") & ~word.endswith("-")
    if not allow_double_hyphen:
        base = base & ~word.contains("--")
    rule = None
    for p in profiles:
        length_ok = F.length(word) > 1
        if p.one_letter_words:
            length_ok = length_ok | word.isin(*p.one_letter_words)
        ok = length_ok
        for banned in p.banned_substrings:
            ok = ok & ~word.contains(banned)
        rule = (F.when if rule is None else rule.when)(language == p.language, ok)
    return base & rule.otherwise(F.lit(False))
