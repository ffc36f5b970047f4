"""Text canonicalization expressions, all native Spark SQL functions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space: ASCII white space (space, tab, line feed, vertical tab,
# form feed, carriage return) and the Unicode space separators, among them the
# non-breaking space, which plain trim() leaves in place.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r"
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and non-breaking spaces."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def title_case(col: Column | str) -> Column:
    """Trim outer white space, then upper-case the first letter of each
    space-separated word and lower-case the rest (``OTP`` becomes ``Otp``)."""
    return F.initcap(strip_space(col))


def canonical_value(
    col: Column | str,
    known: Iterable[str],
    aliases: Mapping[str, str] | None = None,
) -> Column:
    """Map a raw label to its known spelling, ignoring case and outer space.

    Values that match no known spelling (or alias) stay as trimmed text.
    """
    lookup: dict[str, str] = {value.lower(): value for value in known}
    for alias, target in (aliases or {}).items():
        lookup[alias.lower()] = target
    mapping = F.create_map(*[F.lit(x) for pair in sorted(lookup.items()) for x in pair])
    trimmed = strip_space(col)
    return F.coalesce(F.try_element_at(mapping, F.lower(trimmed)), trimmed)


def lookup_label(col: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact lookup of a label in a small constant mapping, with a default."""
    literal = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(F.try_element_at(literal, col), F.lit(default))
