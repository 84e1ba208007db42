"""Spending categories from merchant descriptions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category -> descriptions that map to it, matched exactly and case-sensitively on the
# trimmed text. The labels are kept as the payment service spells them ("Shoping Mall").
DEFAULT_CATEGORY_RULES: Mapping[str, Sequence[str]] = {
    "Ocio": ["Restaurant", "Cinema", "Sports"],
    "Hogar": ["Shoping Mall", "rent"],
    "Seguros": ["car insurance", "home insurance"],
    "Otros": ["leasing"],
}
DEFAULT_CATEGORY = "Otros"
LEISURE = "Ocio"


def categorize(
    description: Column,
    rules: Mapping[str, Sequence[str]] = DEFAULT_CATEGORY_RULES,
    default: str = DEFAULT_CATEGORY,
) -> Column:
    """Category of an already-trimmed description; anything unlisted gets ``default``."""
    expr = None
    for category, labels in rules.items():
        cond = description.isin(list(labels))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
