"""Data-quality views: repeated lines, spelling and name variants, namesakes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.categories import DEFAULT_CATEGORY_RULES
from cardlens.functions.dates import utc_day
from cardlens.functions.text import name_key, trim_control
from cardlens.schema import CSV_FIELDS


def dedupe_payments(raw: DataFrame, fields: list[str] = CSV_FIELDS, id_col: str = "line_id") -> DataFrame:
    """One row per group of byte-identical CSV lines (nulls equal): first id and copies."""
    return raw.groupBy(*fields).agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies")).select(
        id_col, "copies"
    )


def city_spelling_variants(raw: DataFrame) -> DataFrame:
    """Every raw City text with its trimmed lower-case key and the lines carrying it."""
    return (
        raw.where(F.col("City").isNotNull())
        .groupBy(F.col("City").alias("raw_city"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_city", F.lower(trim_control(F.col("raw_city"))).alias("city_key"), "lines")
    )


def name_variants(tx: DataFrame) -> DataFrame:
    """Names that differ only in case or Unicode composition, grouped under one key.

    Rows are counted per exact name first, so the Python normalization runs once
    per distinct name, not per payment.
    """
    per_name = tx.groupBy(F.col("client.name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    keyed = per_name.withColumn("name_key", name_key(F.col("name")))
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_list("name")).alias("variants"), F.sum("n").alias("transactionsCount"))
        .where(F.size("variants") >= 2)
    )


def rejects_per_source_file(rejected: DataFrame) -> DataFrame:
    """Rejected CSV lines per landing file and failing field (from a quarantine table)."""
    return rejected.groupBy("source_file", "field").agg(F.count(F.lit(1)).alias("lines"))


def landing_day(source_file: Column) -> Column:
    """The day in a landing path's first ``/YYYY/MM/DD/``, or null if there is none or no such day."""
    found = F.regexp_extract(source_file, "/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.translate(found, "/", "-").try_cast("date")


def quarantine_trend(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejected CSV lines per landing day and failing field, beside all lines of the day.

    ``first_day`` is the first day on which the field was rejected at all: a problem is new
    on a day when the two are equal. Lines without a landing day are a group of their own.
    """
    day = landing_day(F.col("source_file")).alias("landing_day")
    lines = raw.groupBy(day).agg(F.count(F.lit(1)).alias("lines")).withColumnRenamed("landing_day", "_day")
    per_field = rejected.groupBy(day, "field").agg(F.count(F.lit(1)).alias("rejected"))
    # A window over the few counts of each field; an aggregate joined back would parse all lines again.
    known = per_field.withColumn("first_day", F.min("landing_day").over(Window.partitionBy("field")))
    joined = known.join(lines, F.col("landing_day").eqNullSafe(F.col("_day")))
    return joined.select("landing_day", "field", "rejected", "lines", "first_day")


def category_rule_suggestions(
    tx: DataFrame, rules: Mapping[str, Sequence[str]] = DEFAULT_CATEGORY_RULES, most_edits: int = 2
) -> DataFrame:
    """Descriptions that no category rule names, with their payments and the rule each may misspell.

    The suggestion is the label with the fewest single-character edits, at most ``most_edits``,
    not counting the case of A-Z; of equally close labels the first in code-point order.
    """
    labels = sorted((label, category) for category, own in rules.items() for label in own)
    totals = (
        tx.where(~F.col("description").isin([label for label, _ in labels]))
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("transactionsCount"), F.sum("amount").alias("amount_total"))
    )
    lower = lambda text: F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    options = [
        F.struct(F.levenshtein(lower(F.col("description")), lower(F.lit(label))).alias("edits"), F.lit(label).alias("label"), F.lit(category).alias("category"))
        for label, category in labels
    ]
    best = F.array_min(F.array(*options))
    near = best["edits"] <= most_edits
    return totals.select("*", F.when(near, best["label"]).alias("suggestion"), F.when(near, best["category"]).alias("suggested_category"))


def arrival_lateness_per_day(records: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: dated messages, and how many arrived more than
    ``lateness_seconds`` after their payment."""
    dated = records.where(F.col("transactionDate").isNotNull())
    late = (F.unix_micros("msg_time") - F.unix_micros("transactionDate")) > F.lit(lateness_seconds * 1_000_000)
    return dated.groupBy(utc_day(F.col("msg_time")).alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late_messages")
    )
