"""Text helpers expressed as native Spark column expressions.

Everything here is a ``Column -> Column`` function, so it runs inside
whole-stage code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's ``str.isspace`` treats as white space:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.  Spark's ``trim`` removes only
# U+0020 and Java's ``\s`` misses most of these, so names are cleaned with
# this explicit class instead.
WHITESPACE_CLASS = (
    r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGES = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_RUNS = rf"{WHITESPACE_CLASS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.regexp_replace(_col(c), _EDGES, "")


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of Unicode white space with one ASCII space."""
    return F.regexp_replace(_col(c), _RUNS, " ")


def primary_entity(c: Column | str, separator: str = ";") -> Column:
    """The first element of a separated list, stripped; null gives ''."""
    return F.coalesce(strip_ws(F.substring_index(_col(c), separator, 1)), F.lit(""))


def match_key(c: Column | str) -> Column:
    """Strict join key: stripped, lower-cased, inner white space collapsed.

    Accents and punctuation are kept, so 'Cy-Lo' and 'CyLo' stay apart.
    Null gives ''.
    """
    return F.coalesce(collapse_ws(F.lower(strip_ws(c))), F.lit(""))


def match_key_loose(c: Column | str) -> Column:
    """Loose key used by profiling: strip, lower-case, delete quotes,
    apostrophes and hyphens, then collapse white space with no second strip.
    Null gives ''."""
    stripped = F.lower(strip_ws(c))
    return F.coalesce(collapse_ws(F.translate(stripped, "'\"-", "")), F.lit(""))


def contains_separator(c: Column | str, separator: str = ";") -> Column:
    """True when the text holds the separator; null gives false."""
    return F.coalesce(_col(c).contains(separator), F.lit(False))
