"""Ordered work over keys of any size.

A window over a key sends all its rows to one task. Where one key may hold a large share of
all rows, its rows are cut into ranges of time instead, and each range is a task's work. What
a range needs of those before it comes from a table with one row per key and range.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_DAYS = 7
RANGE = "_range"


def range_of(date: Column) -> Column:
    """The number of the range that holds a DATE."""
    return F.floor(F.unix_date(date) / RANGE_DAYS)


def with_earlier_ranges(rows: DataFrame, keys: list[str], **wanted: tuple[Column, Callable[[str], Column]]) -> DataFrame:
    """``rows`` with a column for each thing wanted of the key's ranges before the row's own.

    ``rows`` has the column ``RANGE``. A thing is an aggregate over the rows of one range, and the function that
    merges it over ranges, such as ``(F.count("*"), F.sum)``. It is null where there is no earlier range.
    The rows are read twice.
    """
    ranges = rows.groupBy(*keys, RANGE).agg(*[gather.alias(name) for name, (gather, _) in wanted.items()])
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    merged = ranges.select(*keys, RANGE, *[merge(name).over(earlier).alias(name) for name, (_, merge) in wanted.items()])
    return rows.join(merged, [*keys, RANGE], "left")
