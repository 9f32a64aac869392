"""Column expressions for parsing table-of-contents lines ``id;name;length;parent``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its ';'. Quoted runs may hold ';'. Possessive
# quantifiers keep matching linear on long lines.
_FIELD = r'((?:[^;"]++|"[^"]*+")*+);'


def split_fields(value: Column) -> Column:
    """Split a line at ';' where each '"' toggles quoting and is dropped.

    An unbalanced quote quotes the rest of the line, so a closing quote is
    appended when the count is odd; a final ';' terminates the last field.
    Empty fields are kept.
    """
    quotes = F.length(value) - F.length(F.regexp_replace(value, '"', ""))
    closed = F.concat(value, F.when(quotes % 2 == 1, F.lit('"')).otherwise(F.lit("")), F.lit(";"))
    fields = F.regexp_extract_all(closed, F.lit(_FIELD), 1)
    return F.transform(fields, lambda f: F.translate(f, '"', ""))


def leading_int(text: Column) -> Column:
    """Parse optional leading whitespace, an optional sign and digits; ignore
    anything after the digits. NULL when there are no digits or the value
    does not fit a 32-bit int."""
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def is_blank(text: Column) -> Column:
    """Empty or only space characters."""
    return F.trim(text) == ""
