"""Decoding of OCC option symbols.

A symbol is ``O:`` + a root of capitals or digits + the expiry as ``YYMMDD`` +
``C`` or ``P`` + the strike in thousandths as eight digits, for example
``O:SPY250404C00375000``: a SPY call at 375.0 expiring 2025-04-04.  Matching
is exact and case-sensitive with no trimming; a symbol that does not match
decodes to NULL pieces, never to an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col

# Whole-text OCC pattern; \z (not $) so a trailing line break cannot match.  The
# text is run through once and its last 15 characters are then tested on their
# own, since a pattern of the pieces in order tries every length of the root.
OCC_PATTERN = r"^O:[A-Z0-9]{16,}+(?<=[0-9]{6}[CP][0-9]{8})\z"

PARTS = ("root", "yymmdd", "cp", "strike_raw")

# Two-digit years up to this value are 20YY, later ones 19YY.
CENTURY_PIVOT = 69


def _matches(s: Column) -> Column:
    return s.rlike(OCC_PATTERN)


def _root(s: Column) -> Column:
    return F.substring(s, F.lit(3), F.length(s) - F.lit(17))


def _yymmdd(s: Column) -> Column:
    return F.substring(s, F.length(s) - F.lit(14), F.lit(6))


def _cp(s: Column) -> Column:
    return F.substring(s, F.length(s) - F.lit(8), F.lit(1))


def _strike_raw(s: Column) -> Column:
    return F.substring(s, F.length(s) - F.lit(7), F.lit(8))


def occ_parts(symbol) -> Column:
    """Struct of ``root``, ``yymmdd``, ``cp`` and ``strike_raw``; all NULL on
    no match.

    After the one whole-text match the tail is fixed: the last eight
    characters are the strike, the one before the side, the six before that
    the date code, so the root is everything between ``O:`` and those fifteen
    characters (the longest root that leaves the rest matching).  Cutting by
    position costs one regex test per piece instead of a regex extraction.
    """
    s = col(symbol)
    ok = _matches(s)
    pieces = {"root": _root(s), "yymmdd": _yymmdd(s), "cp": _cp(s), "strike_raw": _strike_raw(s)}
    return F.struct(*[F.when(ok, pieces[name]).alias(name) for name in PARTS])


def strike_from_raw(strike_raw) -> Column:
    """Eight strike digits in thousandths as a price."""
    return col(strike_raw).cast("double") / F.lit(1000.0)


def expiration_from_yymmdd(yymmdd) -> Column:
    """``YYMMDD`` (six digits) as a date; 00-69 are 2000-2069, 70-99 are
    1970-1999.  Impossible dates give NULL.

    Rearranged as ``YYYY-MM-DD`` and cast, which is several times cheaper than
    checking month and day with date functions; 29 February is kept only in
    leap years.
    """
    y = col(yymmdd)
    century = F.when(F.substring(y, 1, 2) <= str(CENTURY_PIVOT), "20").otherwise("19")
    dash = F.lit("-")
    return F.concat(century, F.substring(y, 1, 2), dash, F.substring(y, 3, 2), dash, F.substring(y, 5, 2)).try_cast("date")


def is_call_from_cp(cp) -> Column:
    """1 for ``C``, otherwise 0, also when the symbol did not decode."""
    return F.when(col(cp) == "C", F.lit(1)).otherwise(F.lit(0))


# Each decoded column reads its piece straight from the symbol behind a single
# match test, so a filter that the optimizer pushes down to the scan stays a
# small expression.


def occ_root(symbol) -> Column:
    s = col(symbol)
    return F.when(_matches(s), _root(s))


def occ_strike(symbol) -> Column:
    s = col(symbol)
    return F.when(_matches(s), strike_from_raw(_strike_raw(s)))


def occ_expiration(symbol) -> Column:
    s = col(symbol)
    return F.when(_matches(s), expiration_from_yymmdd(_yymmdd(s)))


def occ_is_call(symbol) -> Column:
    s = col(symbol)
    return F.when(_matches(s) & (_cp(s) == "C"), F.lit(1)).otherwise(F.lit(0))


def option_type(raw_type, symbol) -> Column:
    """The reported type when present; otherwise ``call`` or ``put`` read from
    the ninth character from the end of the symbol (the side letter, whatever
    the root's length), NULL for any other character or a short symbol."""
    s = col(symbol)
    side = F.when(F.length(s) >= 9, F.substring(s, -9, 1))
    from_symbol = F.when(side == "C", "call").when(side == "P", "put")
    return F.coalesce(col(raw_type), from_symbol)


def encode_occ(root, expiration, is_call, strike) -> Column:
    """Build a symbol from its pieces; the inverse of decoding."""
    cp = F.when(col(is_call) == 1, "C").otherwise("P")
    thousandths = F.lpad(F.round(col(strike) * 1000).cast("long").cast("string"), 8, "0")
    return F.concat(F.lit("O:"), col(root), F.date_format(col(expiration), "yyMMdd"), cp, thousandths)
