"""Safe typing of landed text.

Every landed value arrives as text. These expressions turn it into typed
columns without failing a load: anything that does not fit becomes NULL.
They stay inside the JVM so whole-stage code generation covers them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landing files' null token and the empty string both mean "no value".
NULL_TOKENS = ("\\N", "")

_INT_RE = r"^[+-]?[0-9]+$"
_DEC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BLANKS_RE = r"^[ \t]+|[ \t]+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(*columns: Column) -> Column:
    """Named expressions as columns of a ``select``, each evaluated once per row.

    The optimizer copies a plain column into every expression that uses it, so a payload
    would be parsed again for each of its fields. It doesn't copy what a generator returns.
    """
    return F.inline(F.array(F.struct(*columns)))


def strip_blanks(c) -> Column:
    """Remove outer spaces and tabs."""
    return F.regexp_replace(col_(c), _BLANKS_RE, "")


def null_tokens(c, tokens=NULL_TOKENS) -> Column:
    """Sentinel strings become NULL; everything else is kept as it is."""
    c = col_(c)
    return F.when(~c.isin(*tokens), c)


def parse_integer(c, sql_type: str = "bigint", stripped: bool = False) -> Column:
    """Optional sign and ASCII digits, outer blanks ignored, within range; else NULL. ``stripped`` text has no outer blanks."""
    t = col_(c) if stripped else strip_blanks(c)
    return F.when(t.rlike(_INT_RE), t.try_cast(sql_type))


def parse_double(c, stripped: bool = False) -> Column:
    """A decimal or exponent number, outer blanks ignored; else NULL (no NaN or Infinity). ``stripped`` text has no outer blanks."""
    t = col_(c) if stripped else strip_blanks(c)
    return F.when(t.rlike(_DEC_RE), t.try_cast("double"))


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Strict calendar date in ``yyyy-MM-dd``; other shapes and impossible dates give NULL."""
    c = col_(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_timestamp(c, F.lit(fmt)).cast("date"))


def parse_clock_time(c) -> Column:
    """Keep ``HH:mm:ss`` text only when it is a real time of day."""
    c = col_(c)
    return F.when(c.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"), c)


def parse_iso_utc(c) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC timestamp; any other format gives NULL."""
    c = col_(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$")
    return F.when(shaped, F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def typed(c, sql_type: str) -> Column:
    """Dispatch by target type: integers and doubles are parsed, text passes."""
    if sql_type in ("int", "bigint", "smallint"):
        return parse_integer(c, sql_type)
    if sql_type == "double":
        return parse_double(c)
    if sql_type == "date":
        return parse_date(c)
    return col_(c)
