"""Text expressions: cleaning, token estimates and terms, all JVM-side regexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.strip/str.split see it.
_WS = r"[\s\x1c-\x1f]"

# English text averages about 0.75 words per token.
WORDS_PER_TOKEN = 0.75


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer Unicode whitespace."""
    return F.regexp_replace(_c(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def clean_text(c) -> Column:
    """Normalise article text, in order: CRLF → LF, no-break space → space, runs of
    spaces and tabs → one space, spaces around LF removed, three or more LF → two,
    outer whitespace stripped. Cleaning twice equals cleaning once."""
    t = F.regexp_replace(_c(c), "\r\n", "\n")
    t = F.regexp_replace(t, "\u00a0", " ")
    t = F.regexp_replace(t, "[ \t]+", " ")
    t = F.regexp_replace(t, " *\n *", "\n")
    t = F.regexp_replace(t, "\n{3,}", "\n\n")
    return strip_ws(t)


def words(c) -> Column:
    """Whitespace-separated words (an empty array for blank text)."""
    s = strip_ws(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, rf"(?U){_WS}+"))


def count_tokens(c) -> Column:
    """Token estimate: words / 0.75, rounded; blank text is 0."""
    return F.round(F.size(words(c)) / WORDS_PER_TOKEN).cast("int")


def terms(c) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(r"(?U)[\p{L}\p{Nd}]+"), 0)
