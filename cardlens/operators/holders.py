"""What card holders do over time. A holder is a name with an account number."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.ranges import RANGE, range_of, with_earlier_ranges

HOLDER = ["name", "ccc"]
#: Days from one payment of a series to the next.
INTERVALS = {"week": (6, 8), "month": (28, 31)}


def _payments(tx: DataFrame) -> DataFrame:
    return tx.select("client.id", "client.name", "client.ccc", "date", "amount", "description", F.col("geolocation.city").alias("city"))


def holder_running_spend(tx: DataFrame) -> DataFrame:
    """Every payment with its number among the holder's and the holder's spend up to it, by date and then id.

    A very busy holder's payments are spread over tasks by week.
    """
    rows = _payments(tx).select("id", *HOLDER, "date", "amount", range_of(F.col("date")).alias(RANGE))
    rows = with_earlier_ranges(rows, HOLDER, _payments=(F.count(F.lit(1)), F.sum), _spent=(F.sum("amount"), F.sum))
    here = Window.partitionBy(*HOLDER, RANGE).orderBy("date", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.count(F.lit(1)).over(here) + F.coalesce("_payments", F.lit(0))
    total = F.sum("amount").over(here) + F.coalesce("_spent", F.lit(0.0))
    return rows.select("id", *HOLDER, "date", "amount", number.alias("payment_no"), total.alias("running_total"))


def recurring_payments(tx: DataFrame, min_dates: int = 4) -> DataFrame:
    """Series of payments with one description that a holder makes every week or every month.

    A series is a longest run of payment dates of which each follows the one before within
    ``INTERVALS``. Several payments on a date count as one date, and their amounts all count.
    """
    series = [*HOLDER, "description"]
    dates = _payments(tx).groupBy(*series, "date").agg(F.sum("amount").alias("amount"))
    # All intervals are numbered in one order, so a task sorts its dates once.
    in_order = Window.partitionBy(*series).orderBy("date")
    gaps = dates.withColumn("gap", F.datediff("date", F.lag("date").over(in_order)))
    starts = {every: ~F.coalesce(F.col("gap").between(*days), F.lit(False)) for every, days in INTERVALS.items()}
    numbered = gaps.withColumns({every: F.count_if(start).over(in_order) for every, start in starts.items()})
    runs = F.array(*[F.struct(F.lit(every).alias("every"), F.col(every).alias("number")) for every in INTERVALS])
    found = numbered.select(*series, "date", "amount", F.inline(runs)).groupBy(*series, "every", "number")
    ends = found.agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("dates"), F.sum("amount").alias("amount_total")
    )
    return ends.where(F.col("dates") >= min_dates).drop("number")


def overlapping_city_activity(tx: DataFrame, gap: int = 7) -> DataFrame:
    """For each pair of cities, how often and by how many holders both were used in overlapping periods.

    A stay is a longest run of a holder's payment dates in one city that are at most ``gap`` days apart.
    Stays are matched by the months they touch, and a pair counts in the first month that both touch.
    """
    dates = _payments(tx).select(*HOLDER, "city", "date").distinct()
    place = Window.partitionBy(*HOLDER, "city").orderBy("date")
    new = F.coalesce(F.datediff("date", F.lag("date").over(place)) > gap, F.lit(True))
    stays = dates.withColumn("new", new).withColumn("stay", F.count_if("new").over(place)).groupBy(*HOLDER, "city", "stay")
    month = lambda day: F.year(day) * 12 + F.month(day)
    stays = stays.agg(F.min("date").alias("first"), F.max("date").alias("last")).withColumn("since", month("first"))
    touched = stays.withColumn("month", F.explode(F.sequence("since", month("last"))))
    a, b = touched.alias("a"), touched.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*HOLDER, "month"]]
    both = (F.col("a.city") < F.col("b.city")) & (F.col("a.first") <= F.col("b.last")) & (F.col("b.first") <= F.col("a.last"))
    once = F.col("a.month") == F.greatest("a.since", "b.since")
    pairs = a.join(b, [*same, both, once]).groupBy(F.col("a.city").alias("city_a"), F.col("b.city").alias("city_b"), "a.name", "a.ccc")
    return pairs.count().groupBy("city_a", "city_b").agg(F.sum("count").alias("overlaps"), F.count(F.lit(1)).alias("holders"))


def merge_sessions(parts: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Sessions made of all parts that lie at most ``gap_seconds`` apart.

    ``parts`` are sessions of some of the payments (a single payment starts and ends at once), so sessions of
    different micro-batches merge into those of all payments. Parts are merged within weeks first, so that
    of a very busy holder only sessions meet in one task, not payments.
    """
    week = range_of(F.to_date("session_start"))
    weekly = _merge_sessions(parts.withColumn(RANGE, week), [*HOLDER, RANGE], gap_seconds)
    return _merge_sessions(weekly, HOLDER, gap_seconds)


def _merge_sessions(parts: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max(F.unix_micros("session_end")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("session_start") - reached > gap_seconds * 1_000_000, F.lit(True))
    numbered = parts.withColumn("apart", apart).withColumn("number", F.count_if("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("transactionsCount").alias("transactionsCount"),
        F.sum("amount_total").alias("amount_total"),
    )
    return merged.drop("number")
