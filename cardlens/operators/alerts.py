"""Payments far above what their holder usually spends.

A holder is a name with an account number, and the payments are ordered by arrival. The search
can start from what earlier payments add up to, so a stream need not read them again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.holders import HOLDER
from cardlens.operators.ranges import RANGE, with_earlier_ranges

ARRIVAL = ["msg_time", "topic", "part_no", "msg_offset"]
MICROS_PER_HOUR = 3_600_000_000


def arrival() -> Column:
    """A payment's place in the order of arrival."""
    return F.struct(*ARRIVAL)


def holder_totals(payments: DataFrame) -> DataFrame:
    """``name, ccc, payments, spent, last``: number, sum and latest arrival of each holder's payments."""
    return payments.groupBy(*HOLDER).agg(F.count(F.lit(1)).alias("payments"), F.sum("price").alias("spent"), F.max(arrival()).alias("last"))


def merge_totals(previous: DataFrame, added: DataFrame) -> DataFrame:
    """Totals over the payments of both tables of :func:`holder_totals`."""
    both = previous.unionByName(added).groupBy(*HOLDER)
    return both.agg(F.sum("payments").alias("payments"), F.sum("spent").alias("spent"), F.max("last").alias("last"))


def with_usual_spend(payments: DataFrame, opening: DataFrame) -> DataFrame:
    """``payments`` with the number and average price of the holder's earlier ones.

    ``payments`` has ``ARRIVAL``, the holder and a whole-number ``price``. ``opening`` has ``payments`` and ``spent``
    of each holder's payments before all of these. A very busy holder's payments are spread over tasks by
    hour of arrival. Both tables are read twice.
    """
    hour = F.floor(F.unix_micros("msg_time") / MICROS_PER_HOUR)
    rows = payments.select("*", F.lit(1).cast("long").alias("n"), F.col("price").alias("sum"), hour.alias(RANGE))
    # What was spent before counts as a range of its own, ahead of all others.
    before = opening.select(*HOLDER, F.col("payments").alias("n"), F.col("spent").alias("sum"), F.lit(-(2**62)).alias(RANGE))
    known = with_earlier_ranges(rows.unionByName(before, allowMissingColumns=True), HOLDER, _n=(F.sum("n"), F.sum), _sum=(F.sum("sum"), F.sum))
    here = Window.partitionBy(*HOLDER, RANGE).orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(here), F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))
    counted = known.withColumn("previous_payments", earlier("n")).withColumn("previous_sum", earlier("sum")).where("topic is not null")
    usual = F.try_divide(F.col("previous_sum").cast("double"), F.col("previous_payments"))
    return counted.select(*payments.columns, "previous_payments", "previous_sum", usual.alias("usual_amount"))


def is_alert(factor: int, min_payments: int) -> Column:
    """Whether a payment of :func:`with_usual_spend` exceeds ``factor`` times the average of at least ``min_payments`` others."""
    return (F.col("previous_payments") >= min_payments) & (F.col("price") * F.col("previous_payments") > factor * F.col("previous_sum"))
