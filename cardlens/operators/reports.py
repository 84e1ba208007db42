"""Reports over the nested transaction table.

Every report is a ``DataFrame -> DataFrame`` function. The report constants
(purchases over 500, the city London, the leisure category, 30 days) are
default arguments. Groupings are plain ``groupBy`` aggregates, so
Spark combines partial counts map-side and a hot key (one city or one name
holding a large share of all rows) costs one row per map task in the shuffle.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.categories import LEISURE

HIGH_VALUE_THRESHOLD = 500.0
HOME_CITY = "London"
RECENT_DAYS = 30
EPOCH = dt.date(1970, 1, 1)


def _flat_columns() -> list[Column]:
    return [
        F.col("client.id").alias("id"),
        F.col("client.name").alias("name"),
        F.col("date"),
        F.col("amount"),
        F.col("description"),
        F.col("category"),
        F.col("geolocation.latitude").alias("latitude"),
        F.col("geolocation.longitude").alias("longitude"),
        F.col("geolocation.city").alias("city"),
        F.col("geolocation.country").alias("country"),
    ]


def _count_by(tx: DataFrame, *keys: Column, name: str = "transactionsCount") -> DataFrame:
    return tx.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def transactions_per_city(tx: DataFrame) -> DataFrame:
    """Rows per (trimmed, case-sensitive) city. The count column is named ``count``."""
    return _count_by(tx, F.col("geolocation.city").alias("city"), name="count")


def high_value_clients(tx: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Name and account of every purchase strictly above ``threshold``; repeats stay."""
    return tx.where(F.col("amount") > threshold).select(
        F.col("client.name").alias("name"), F.col("client.ccc").alias("ccc")
    )


def clients_in_city(tx: DataFrame, city: str = HOME_CITY) -> DataFrame:
    """Rows per client name among payments in ``city`` (exact, case-sensitive)."""
    return _count_by(tx.where(F.col("geolocation.city") == city), F.col("client.name").alias("name"))


def category_transactions(tx: DataFrame, category: str = LEISURE) -> DataFrame:
    """Payments of one category, flattened to ten columns."""
    return tx.where(F.col("category") == category).select(*_flat_columns())


def latest_date(tx: DataFrame) -> DataFrame:
    """One row: the greatest payment date, or 1970-01-01 for an empty table."""
    return tx.agg(F.coalesce(F.max("date"), F.lit(EPOCH)).alias("latest_date"))


def latest_date_value(tx: DataFrame) -> Column:
    """The latest date as a scalar subquery, evaluated once per query, no collect."""
    return latest_date(tx).scalar()


def last_30_days_as_written(tx: DataFrame) -> DataFrame:
    """Dated rows per name: what the 30-day test ``date - latest < 30`` keeps as it is written.

    No date lies after the latest, so every dated row passes, whatever the latest is.
    :func:`last_n_days` is the window the name promises.
    """
    return _count_by(tx.where(F.col("date").isNotNull()), F.col("client.name").alias("name"))


def last_n_days(tx: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Rows per name over the ``days`` days ending on the data's latest date.

    The payments are read once, to count them per name and day; the latest date comes from these counts.
    """
    daily = _count_by(tx, F.col("client.name").alias("name"), F.col("date"), name="n")
    # By the test of n, Spark takes the dates from the counts in both places, and so computes these once.
    date = F.when(F.col("n") > 0, F.col("date"))
    recent = daily.where(F.datediff(daily.agg(F.max(date)).scalar(), date) < days)
    return recent.groupBy("name").agg(F.sum("n").alias("transactionsCount"))


def within_last_days(tx: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Rows with ``0 <= latest - date < days``, anchored on the data's latest date."""
    gap = F.datediff(latest_date_value(tx), F.col("date"))
    return tx.where((gap >= 0) & (gap < days))


def days_from_latest(tx: DataFrame) -> DataFrame:
    """Signed whole days from the latest date to each row's date (0 on the latest day)."""
    return tx.select(
        F.col("client.id").alias("id"),
        F.col("date"),
        F.datediff(F.col("date"), latest_date_value(tx)).alias("days"),
    )


def transactions_per_country(enriched: DataFrame) -> DataFrame:
    """Rows per looked-up country; ``N/A`` is a group of its own."""
    return _count_by(enriched, F.col("geolocation.country").alias("country"))


def transactions_per_payment_type(tx: DataFrame) -> DataFrame:
    """Rows per card type exactly as typed; null is a group of its own."""
    return _count_by(tx, F.col("creditCardType"))


def transactions_per_category(tx: DataFrame) -> DataFrame:
    """Rows and total amount per spending category."""
    return tx.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactionsCount"), F.sum("amount").alias("amount_total")
    )


def daily_transactions(tx: DataFrame) -> DataFrame:
    """Rows and total amount per payment day."""
    return tx.groupBy("date").agg(F.count(F.lit(1)).alias("transactionsCount"), F.sum("amount").alias("amount_total"))


def monthly_client_activity(tx: DataFrame) -> DataFrame:
    """Rows per (name, first day of the month)."""
    return _count_by(tx, F.col("client.name").alias("name"), F.trunc("date", "month").alias("month"))


def spend_per_country_month(enriched: DataFrame) -> DataFrame:
    """Rows and total amount per looked-up country and first day of the month."""
    return enriched.groupBy(F.col("geolocation.country").alias("country"), F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactionsCount"), F.sum("amount").alias("amount_total")
    )


def city_payment_type_counts(tx: DataFrame) -> DataFrame:
    """Rows per (city, card type); sums over card types give the per-city report."""
    return _count_by(tx, F.col("geolocation.city").alias("city"), F.col("creditCardType"))


def spend_per_card_type(tx: DataFrame) -> DataFrame:
    """Rows, total and average amount per card type."""
    return (
        tx.groupBy("creditCardType")
        .agg(F.count(F.lit(1)).alias("transactionsCount"), F.sum("amount").alias("amount_total"))
        .withColumn("amount_avg", F.col("amount_total") / F.col("transactionsCount"))
    )


def high_value_per_client(tx: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Purchases above ``threshold`` per (name, account), with the largest amount."""
    return (
        tx.where(F.col("amount") > threshold)
        .groupBy(F.col("client.name").alias("name"), F.col("client.ccc").alias("ccc"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.max("amount").alias("amount_max"))
    )


def recent_high_value_clients(
    tx: DataFrame, days: int = RECENT_DAYS, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Purchases above ``threshold`` per name within the last ``days`` days of data."""
    recent = within_last_days(tx, days).where(F.col("amount") > threshold)
    return _count_by(recent, F.col("client.name").alias("name"))


def top_clients_per_city(tx: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest names per city; ties go to the smaller name.

    ``row_number() <= top`` lets Spark insert a partial window group limit before
    the shuffle, so a city with millions of names sends only ``top`` rows per task.
    """
    counts = _count_by(tx, F.col("geolocation.city").alias("city"), F.col("client.name").alias("name"))
    order = Window.partitionBy("city").orderBy(F.col("transactionsCount").desc(), F.col("name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("city", "rank", "name", "transactionsCount")
    )


def client_activity_span(tx: DataFrame) -> DataFrame:
    """First and last payment day, rows and distinct active days per name."""
    per_day = tx.groupBy(F.col("client.name").alias("name"), "date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("n").alias("transactionsCount"),
        F.count(F.lit(1)).alias("active_days"),
    )


def namesake_accounts(tx: DataFrame) -> DataFrame:
    """Names used with at least two accounts, which the name-keyed reports merge."""
    per_account = tx.groupBy(F.col("client.name").alias("name"), F.col("client.ccc").alias("ccc")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_account.groupBy("name")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("transactionsCount"))
        .where(F.col("accounts") >= 2)
    )


def invalid_coordinates(tx: DataFrame) -> DataFrame:
    """Rows whose coordinates cannot be a place on Earth (0,0 is valid)."""
    lat, lon = F.col("geolocation.latitude"), F.col("geolocation.longitude")
    return tx.where(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)).select(
        F.col("client.id").alias("id"), lat.alias("latitude"), lon.alias("longitude")
    )


def sql_leisure_report(tx: DataFrame, category: str = LEISURE) -> DataFrame:
    """The leisure report in its short SQL form: client id, amount, description, card type."""
    return tx.sparkSession.sql(
        "SELECT client.id AS idClient, amount, description, creditCardType "
        "FROM {transactions} WHERE category = :category",
        args={"category": category},
        transactions=tx,
    )


def client_join_report(tx: DataFrame, city: str = HOME_CITY) -> DataFrame:
    """Per-name counts in ``city`` through an inner join to a client table keyed by id.

    The client table holds one row per ``client.id``; both sides are partitioned on
    the id, and the join matches every transaction to exactly one client row.
    """
    clients = tx.select(F.col("client.id").alias("client_id"), F.col("client.name").alias("name"))
    payments = tx.where(F.col("geolocation.city") == city).select(F.col("client.id").alias("idClient"))
    joined = payments.join(clients, payments["idClient"] == clients["client_id"], "inner")
    return _count_by(joined, F.col("name"))


def flat_with_country(enriched: DataFrame) -> DataFrame:
    """The enriched table flattened to nine columns for CSV export."""
    return enriched.select(
        F.col("client.id").alias("idClient"),
        "date",
        "amount",
        "description",
        "category",
        F.col("geolocation.latitude").alias("latitude"),
        F.col("geolocation.longitude").alias("longitude"),
        F.col("geolocation.city").alias("city"),
        F.col("geolocation.country").alias("country"),
    )


def spend_cube(enriched: DataFrame) -> DataFrame:
    """Payments and spend by country, category and month, with the totals over any of them.

    Null stands for all values. The totals are made from the groups, not from the payments again.
    """
    dimensions = ["country", "category", "month"]
    keys = [F.col("geolocation.country").alias("country"), F.col("category"), F.trunc("date", "month").alias("month")]
    groups = enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    return groups.cube(*dimensions).agg(F.sum("n").alias("transactionsCount"), F.sum("amount").alias("amount_total"))
