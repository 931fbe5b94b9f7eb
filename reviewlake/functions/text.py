"""Text expressions: trimming, code-point length, normalisation, keywords."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: ASCII tab to carriage
# return, the four information separators, space, NEL, NBSP, Ogham space mark,
# en quad to hair space, line and paragraph separators, narrow NBSP, medium
# mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680"
    "\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
)


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing space characters (0x20) only."""
    return F.trim(c)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind, like str.strip()."""
    ws = UNICODE_WHITESPACE
    return F.regexp_replace(c, f"^[{ws}]+|[{ws}]+\\z", "")


def code_points(c: Column) -> Column:
    """Length in Unicode code points, as stored (no normalisation)."""
    return F.length(c)


def squeeze_whitespace(c: Column) -> Column:
    """Lower-case, collapse every run of white space to one space, trim ends."""
    ws = UNICODE_WHITESPACE
    return F.trim(F.regexp_replace(F.lower(c), f"[{ws}]+", " "))
