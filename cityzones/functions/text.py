"""Strict text-to-number parsing as column expressions.

Spark's own casts are lenient (a cast to BIGINT truncates '5.7', a cast to DOUBLE accepts
'NaN', 'Infinity' or '1d'), so every parse first checks the text against a regular expression
and only then casts. A failed check gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally negative run of ASCII digits.
INTEGER_RE = r"^-?[0-9]+\z"
# An optionally signed run of ASCII digits, used where a leading '+' is accepted.
SIGNED_INTEGER_RE = r"^[+-]?[0-9]+\z"
# A decimal number with a point: optional sign, digits, optional point and fraction, optional
# exponent. Decimal commas, 'NaN', 'Infinity' and non-ASCII signs do not match.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (space, tab, line breaks, form feed)."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def parse_integer(text: Column, allow_plus: bool = True) -> Column:
    """BIGINT of trimmed text that is a base-10 integer, else null (also on overflow)."""
    t = strip_ws(text)
    pattern = SIGNED_INTEGER_RE if allow_plus else INTEGER_RE
    return F.when(t.rlike(pattern), t.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """DOUBLE of text that is a decimal number with a point, white space around allowed."""
    t = strip_ws(text)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))
