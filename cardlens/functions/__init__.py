"""Column expressions: pure ``Column -> Column`` building blocks, all JVM-side."""

from cardlens.functions.categories import DEFAULT_CATEGORY_RULES, categorize
from cardlens.functions.dates import event_date, parse_payment_date, utc_day
from cardlens.functions.numbers import parse_decimal, parse_integer
from cardlens.functions.render import row_text
from cardlens.functions.text import trim_control

__all__ = [
    "DEFAULT_CATEGORY_RULES",
    "categorize",
    "event_date",
    "parse_decimal",
    "parse_integer",
    "parse_payment_date",
    "row_text",
    "trim_control",
    "utc_day",
]
