"""Text expressions: trimming, case folding, matching and field splitting.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation (or, for array lambdas, inside the JVM).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what "trim" removes from ids and fields.  Spark's
# own trim removes only spaces, so the full control range is spelled out.
BLANKS = "".join(chr(code) for code in range(0x21))

# A plain number as written in text fields: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  Spark's cast also
# accepts surrounding blanks, "NaN", "Infinity" and type suffixes; those are
# treated as unparseable.
NUMBER_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Stars in a feed line: digits with an optional ".digits" part.  Patterns are
# anchored with \A and \z because Java's $ also matches before a final line
# terminator such as a trailing carriage return.
PLAIN_DECIMAL_PATTERN = r"\A[0-9]+([.][0-9]+)?\z"


def trim_blanks(col: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.btrim(_col(col), F.lit(BLANKS))


def simple_lower(col: Column | str) -> Column:
    """Lower-case with the simple (one code point to one) Unicode mapping.

    Spark lowers with the full mapping, which turns capital dotted I into two
    code points and a final capital sigma into the final small sigma.  Mapping
    those two letters first makes the result the simple lower case.
    """
    return F.lower(F.translate(_col(col), "İΣ", "iσ"))


def contains_text(col: Column | str, text: str) -> Column:
    """Literal, case-sensitive substring test; null input gives null, which a filter drops.

    Left unwrapped so that Spark pushes it into the Parquet scan.
    """
    return _col(col).contains(F.lit(text))


def contains_text_ignore_case(col: Column | str, text: str) -> Column:
    """Substring test on simple lower case; an empty text matches any non-null value."""
    return F.coalesce(simple_lower(col).contains(F.lit(_simple_lower_py(text))), F.lit(False))


def full_match(col: Column | str, regex: str) -> Column:
    """True when the regex matches the whole value (null when the value is null)."""
    return _col(col).rlike(r"\A(?:" + regex + r")\z")


def split_keep_all(col: Column | str, separator: str) -> Column:
    """Split on a literal separator, keeping every field, trailing empty ones too."""
    return F.split(_col(col), re.escape(separator), -1)


def split_fields(col: Column | str, separator: str) -> Column:
    """Split on a literal separator and drop trailing empty fields.

    An empty value gives an empty array, as does a value made only of
    separators.
    """
    parts = split_keep_all(col, separator)
    tail = F.array_position(F.reverse(F.transform(parts, lambda x: x != F.lit(""))), True)
    return F.when(tail == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, 1, F.size(parts) - tail + 1))


def field(parts: Column, position: int) -> Column:
    """1-based field of a split array; null when absent or empty."""
    return F.nullif(F.get(parts, position - 1), F.lit(""))


def parse_number(col: Column | str) -> Column:
    """Text to double; null unless the text is a plain number."""
    c = _col(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def state_code(address: Column | str) -> Column:
    """Text between the last ``", "`` of an address and the next space or the end.

    Null when the address holds no ``", "``.
    """
    a = _col(address)
    return F.when(F.instr(a, ", ") > 0, F.regexp_extract(a, r"(?s)^.*, ([^ ]*)", 1))


def _simple_lower_py(text: str) -> str:
    return text.replace("İ", "i").replace("Σ", "σ").lower()


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
