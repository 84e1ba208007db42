"""Values that are used several times but computed once."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often it is used."""
    return F.transform(F.array(value), use)[0]


def worked_out(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once whatever later filters test.

    Spark moves a filter below the columns that it names and computes them there again, each time it
    names them. It moves none below a generator, here one that returns each row as it is.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
