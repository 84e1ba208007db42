"""Strict text-to-number conversion.

Spark's cast is lenient (it trims, accepts 'Infinity', hex floats, suffixes), so
each text is first checked against the grammar the payment files promise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.text import trim_control

# Optional sign and ASCII digits, nothing else (no space, point, comma or line end).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Optional sign, digits with at most one point and at least one digit,
# then an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_integer(text: Column) -> Column:
    """BIGINT from untrimmed integer text, or null when not valid or out of range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """DOUBLE (nearest value) from decimal text after trimming U+0000-U+0020, or null."""
    trimmed = trim_control(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))
