"""Scalar column expressions used by every job.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Leading/trailing white space, in the Unicode sense.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Optional edge white space and sign, digits, then an optional fractional part that is dropped.
_WHOLE_NUMBER = r"(?U)^\s*([+-]?\d+)(\.\d*)?\s*$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# Token separators: every Unicode white-space character plus the four
# information separators U+001C..U+001F, matching Python's str.split():
# tab, line feed, vertical tab, form feed, carriage return, U+001C..U+001F,
# space, next line, no-break space, ogham space mark, U+2000..U+200A,
# line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
TOKEN_SEPARATORS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_SECONDS_PER_DAY = 86400
# Epoch seconds whose date fits 0001-01-01 .. 9999-12-31.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799
# Epoch 0 .. 86399 all give 1970-01-01, which the period files use for "missing".
SENTINEL_DATE = dt.date(1970, 1, 1)

# Pay multipliers 0.9**n for n = 0..9 strikes, written out exactly so that
# pay is computed in decimal arithmetic, never in floating point.
STRIKE_FACTORS = [
    "1",
    "0.9",
    "0.81",
    "0.729",
    "0.6561",
    "0.59049",
    "0.531441",
    "0.4782969",
    "0.43046721",
    "0.387420489",
]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnOrName) -> Column:
    """Text without leading or trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def lenient_integer(c: ColumnOrName, type_name: str = "bigint") -> Column:
    """Text to an integer type: trimmed, a fractional part dropped, junk to NULL.

    ``' 34 '`` gives 34, ``'25.7'`` gives 25; ``'x'``, ``''``, ``'E123'`` and
    NULL give NULL, as does a value outside the type's range.
    """
    return F.regexp_extract(_col(c), _WHOLE_NUMBER, 1).try_cast(type_name)


def lenient_decimal(c: ColumnOrName, precision: int = 10, scale: int = 0) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half away from zero.

    Blank, junk or too many integer digits give NULL.
    """
    return trimmed(c).try_cast(f"decimal({precision},{scale})")


def epoch_to_date(c: ColumnOrName) -> Column:
    """Epoch seconds (as text or number) to their UTC date; junk gives NULL.

    Computed with integer arithmetic, so the session time zone cannot change it.
    """
    n = lenient_integer(c, "bigint")
    days = (n - F.pmod(n, F.lit(_SECONDS_PER_DAY))) / _SECONDS_PER_DAY
    return F.when(
        n.between(_MIN_EPOCH, _MAX_EPOCH),
        F.date_from_unix_date(days.cast("int")),
    )


def null_sentinel(d: ColumnOrName) -> Column:
    """NULL for the 1970-01-01 placeholder date, the date itself otherwise."""
    d = _col(d)
    return F.when(d != F.lit(SENTINEL_DATE), d)


def period_date(c: ColumnOrName) -> Column:
    """Period start or end: epoch seconds to date, with the placeholder as NULL."""
    return null_sentinel(epoch_to_date(c))


def parse_iso_date(c: ColumnOrName) -> Column:
    """Strict ``yyyy-mm-dd`` text to a date; other formats and impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), c.try_cast("date"))


def is_weekday(d: ColumnOrName) -> Column:
    """True Monday to Friday, False on Saturday and Sunday, NULL for NULL."""
    return F.dayofweek(_col(d)).between(2, 6)


def is_weekend(d: ColumnOrName) -> Column:
    return F.dayofweek(_col(d)).isin(1, 7)


def token_list(text: ColumnOrName) -> Column:
    """White-space separated tokens of a text in order, repeats kept.

    Every separator is first mapped to a plain space with ``translate`` (a
    character table, far cheaper than a Unicode regular expression), then the
    text is split on spaces.
    """
    spaced = F.translate(_col(text), TOKEN_SEPARATORS, " " * len(TOKEN_SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")


def tokens(text: ColumnOrName) -> Column:
    """Distinct white-space separated tokens of a text, as an array."""
    return F.array_distinct(token_list(text))


def strike_factor(n: ColumnOrName) -> Column:
    """0.9 to the power n as an exact decimal(10,9), for n from 0 to 9; NULL otherwise."""
    n = _col(n)
    factors = F.expr(f"array({', '.join(f'CAST({f} AS DECIMAL(10,9))' for f in STRIKE_FACTORS)})")
    return F.when(n.between(0, 9), F.element_at(factors, (n + 1).cast("int")))


def apply_penalty(salary: ColumnOrName, n: ColumnOrName) -> Column:
    """``round(salary * 0.9**n, 2)`` in exact decimal, halves away from zero, as decimal(23,2)."""
    product = _col(salary).cast("decimal(23,2)") * strike_factor(n)
    return F.round(product, 2).cast("decimal(23,2)")


def remove_penalty(salary: ColumnOrName, n: ColumnOrName) -> Column:
    """``round(salary / 0.9**n, 2)``: the inverse of :func:`apply_penalty`."""
    quotient = _col(salary).cast("decimal(23,2)") / strike_factor(n)
    return F.round(quotient, 2).cast("decimal(23,2)")
