"""Loose report numbers.

Report cells carry thousands commas, units and stray text. A value is read
the way a forgiving float parser reads it: drop every comma, skip leading
white space, then take the longest leading number (sign, digits with an
optional point, optional exponent). Text without such a prefix is null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space skipped before a number: ASCII spaces plus the Unicode spaces
# a text export can contain (no-break, byte-order mark, typographic spaces).
_LEADING_SPACE = "[\\s\\u00A0\\uFEFF\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]*"
NUMBER_PREFIX = "^" + _LEADING_SPACE + "([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

NUMBER_TYPE = "decimal(38,10)"

# A number whose digits are all zeros, with any exponent.
ZERO_NUMBER = "^[+-]?(?:0+\\.?0*|\\.0+)(?:[eE][+-]?[0-9]+)?$"


def parse_number(text: Column) -> Column:
    """Parsed value of a report cell as decimal(38,10); null when unreadable.

    Values that do not fit decimal(38,10) are null as well.
    """
    cleaned = F.replace(text, F.lit(","), F.lit(""))
    # Most cells are a number and nothing else, which the cast reads without a
    # pattern. It also takes other scripts' digits and control characters in front,
    # so only ASCII text that begins with a sign, point or digit goes that way.
    ascii_only = F.octet_length(cleaned) == F.char_length(cleaned)
    plain = (cleaned >= "+") & (cleaned < ":") & F.substring(cleaned, -1, 1).between("0", "9") & ascii_only
    return F.coalesce(F.when(plain, cleaned.try_cast(NUMBER_TYPE)), F.when(cleaned != "", _leading_number(cleaned)))


def _leading_number(cleaned: Column) -> Column:
    prefix = F.regexp_extract(cleaned, NUMBER_PREFIX, 1)
    # A zero with a large exponent ('0E100') is 0, but the decimal cast
    # counts its exponent as integer digits and overflows, so zeros are
    # caught first. No match extracts ''.
    return F.when(prefix.rlike(ZERO_NUMBER), F.lit(0).cast(NUMBER_TYPE)).when(prefix != "", prefix.try_cast(NUMBER_TYPE))


def to_money(value: Column, scale: int = 6, precision: int = 18) -> Column:
    """Round a decimal half away from zero to ``scale`` places; null if it overflows."""
    return F.round(value, scale).try_cast(f"decimal({precision},{scale})")


def scale_by(value: Column, factor: Decimal) -> Column:
    """Exact product of a parsed value and a rate, with room for any rate."""
    factor = Decimal(str(factor))
    digits = len(factor.as_tuple().digits)
    exponent = -factor.as_tuple().exponent if factor.as_tuple().exponent < 0 else 0
    rate = F.lit(factor).cast(f"decimal({max(digits, exponent + 1)},{exponent})")
    return value.try_cast("decimal(24,10)") * rate
