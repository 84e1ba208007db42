"""Payments that one card holder cannot have made in person."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.dates import utc_day
from cardlens.functions.text import trim_control
from cardlens.operators.joins import key_counts, split_left_join
from cardlens.operators.ranges import RANGE, range_of, with_earlier_ranges

EARTH_RADIUS_KM = 6371
MICROS_PER_HOUR = 3_600_000_000
#: Payments whose holder, time and place are known.
_KNOWN = (
    "name is not null and ccc is not null and transactionDate is not null "
    "and latitude between -90 and 90 and longitude between -180 and 180"
)


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance between two points in degrees on a sphere (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_travel(records: DataFrame, max_kmh: float = 900) -> DataFrame:
    """Payments too far from the same holder's previous one for a journey at ``max_kmh``.

    ``records`` are decoded payment messages, each once. A holder is a trimmed name with an
    account number. Payments are taken in the order in which they happened, not arrived;
    those without a time, holder or possible place are left out. At the same instant any
    distance counts. A very busy holder's payments are spread over tasks by week.
    """
    known = records.where(_KNOWN).withColumn("name", trim_control(F.col("name")))
    order = ["transactionDate", "topic", "part_no", "msg_offset"]
    known = known.select(*order, "name", "ccc", "latitude", "longitude", range_of(utc_day(F.col("transactionDate"))).alias(RANGE))
    payment = F.struct(*order, "latitude", "longitude")
    known = with_earlier_ranges(known, ["name", "ccc"], _last=(F.max(payment), F.max))
    before = F.coalesce(F.lag(payment).over(Window.partitionBy("name", "ccc", RANGE).orderBy(*order)), "_last")
    pairs = known.withColumn("_before", before).where("_before is not null")
    km = great_circle_km(F.col("_before.latitude"), F.col("_before.longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.unix_micros("transactionDate") - F.unix_micros("_before.transactionDate")) / MICROS_PER_HOUR
    return pairs.withColumn("distance_km", km).where(F.col("distance_km") > hours * max_kmh).select(
        "topic", "part_no", "msg_offset", "name", "ccc", "transactionDate", F.col("_before.transactionDate").alias("previous_date"), "distance_km"
    )


def first_alerts(alerts: DataFrame) -> DataFrame:
    """``name, ccc, alert``: when each holder's card first showed impossible travel."""
    return alerts.groupBy("name", "ccc").agg(F.min("transactionDate").alias("alert"))


def compromised_cities(records: DataFrame, alerts: DataFrame, days: int = 30) -> DataFrame:
    """For each city its holders, and those who paid there within ``days`` before their first alert.

    A city where cards are copied has a high ``share`` of such holders. ``records`` are the payments
    given to :func:`impossible_travel`, with their ``city``, and ``alerts`` its result. Payments without a
    city are left out, and one at the very instant of the alert is no hit. Both tables are read several times.
    """
    paid = records.where(_KNOWN).where("city is not null").select(
        trim_control(F.col("name")).alias("name"), "ccc", trim_control(F.col("city")).alias("city"), "transactionDate"
    )
    holders = key_counts(paid, ["name", "ccc"]).join(first_alerts(alerts), ["name", "ccc"])
    before = F.unix_micros("alert") - F.unix_micros("transactionDate")
    hit = F.coalesce((before > 0) & (before <= days * 24 * MICROS_PER_HOUR), F.lit(False))
    visits = split_left_join(paid, holders, ["name", "ccc"]).groupBy("city", "name", "ccc").agg(F.max(hit).alias("hit"))
    cities = visits.groupBy("city").agg(F.count(F.lit(1)).alias("holders"), F.count_if("hit").alias("hit_holders"))
    return cities.withColumn("share", F.col("hit_holders") / F.col("holders"))
