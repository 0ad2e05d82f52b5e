"""Lenient typing of order-line text fields.

Bad values become NULL instead of failing the job, whatever the session's ANSI
setting: every cast is guarded by a pattern and done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, digits and an optional fraction that is truncated.
_INT_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A floating-point field: decimal or exponent form.
_DOUBLE_FORM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special floating-point literals, case-insensitive.
_DOUBLE_SPECIAL = r"^(?i)([+-]?(inf|infinity)|nan)$"
# An ISO calendar date with two-digit month and day.
_DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_space(c: Column) -> Column:
    """Remove surrounding ASCII white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def lenient_int(c: Column) -> Column:
    """Text to int: sign, digits and optional fraction truncated toward zero.

    Exponents, commas, symbols and values outside the 32-bit range give NULL,
    so "3.7" is 3, "-0.9" is 0 and "1e2" or "2147483648" are NULL.
    """
    s = strip_space(c)
    whole = F.regexp_replace(s, r"\..*$", "")
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(s.rlike(_INT_FORM), whole.try_cast("int"))


def lenient_double(c: Column) -> Column:
    """Text to double: decimal or exponent form, NaN or Infinity; anything else NULL."""
    s = strip_space(c)
    return F.when(s.rlike(_DOUBLE_FORM) | s.rlike(_DOUBLE_SPECIAL), s.try_cast("double"))


def strict_date(c: Column) -> Column:
    """Text to date when it is exactly yyyy-MM-dd naming a real calendar day."""
    return F.when(c.rlike(_DATE_FORM), F.try_to_date(c, "yyyy-MM-dd"))
