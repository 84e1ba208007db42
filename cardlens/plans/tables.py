"""Entry points over a folder of payment tables (``<folder>/<table>.parquet``).

Each function takes a SparkSession and the folder, reads the tables it needs
and returns the report as a DataFrame. Reports over CSV lines use the
validated rows (invalid lines are set aside, as ``on_error="drop"`` does).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.categories import categorize as category_of
from cardlens.functions.dates import event_date, parse_payment_date
from cardlens.functions.numbers import parse_decimal, parse_integer
from cardlens.functions.render import row_text as render_row
from cardlens.functions.text import trim_control
from cardlens.operators import approx, borders, geo, holders, quality, repair, replies, reports, travel
from cardlens.operators.normalize import DROP, classify_records, facts_from_records
from cardlens.operators.normalize import normalize_csv as normalize_csv_frame
from cardlens.operators.normalize import quarantine_csv_lines, quarantine_from_records
from cardlens.plans.publish import SUBJECT_COLUMNS
from cardlens.plans.publish import result_messages as publish_rows
from cardlens.plans.registry import REPORTS
from cardlens.plans.workspace import new_work_dir, stored
from cardlens.sources import messages as msg
from cardlens.sources.csv import csv_lines as export_csv_lines
from cardlens.sources.sinks import CSV, ORC, PARQUET, read_report, write_report
from cardlens.sources.synthetic import synthetic_transactions as generate
from cardlens.sources.tables import CARD_PAYMENTS, COUNTRY_SHAPES, GEOCODE_REPLIES, PAYMENT_MESSAGES, read_table


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CARD_PAYMENTS)


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The validated, nested transaction table of the folder's CSV lines."""
    return normalize_csv_frame(payments(spark, folder), id_col="line_id", on_error=DROP)


def shapes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_SHAPES)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions with their countries; the lines are read once for the lookup and once for the join."""
    tx = transactions(spark, folder)
    lookup = geo.counted_lookup(tx, geo.country_index(shapes(spark, folder)))
    return geo.attach_country(tx, stored(lookup, "countries"))


def geocode_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GEOCODE_REPLIES)


def payment_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYMENT_MESSAGES)


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode_records(payment_messages(spark, folder))


def message_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return facts_from_records(classify_records(decoded(spark, folder)), DROP)


# --- column-level views of the raw lines ---------------------------------------------


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return payments(spark, folder).select(
        "line_id", "Transaction_date", parse_payment_date(F.col("Transaction_date")).alias("date")
    )


def trim_fields(spark: SparkSession, folder: str) -> DataFrame:
    return payments(spark, folder).select(
        "line_id",
        trim_control(F.col("Name")).alias("name"),
        trim_control(F.col("City")).alias("city"),
        trim_control(F.col("Description")).alias("description"),
    )


def cast_numerics(spark: SparkSession, folder: str) -> DataFrame:
    return payments(spark, folder).select(
        "line_id",
        parse_integer(F.col("Account_Created")).alias("ccc"),
        parse_decimal(F.col("Price")).alias("amount"),
        parse_decimal(F.col("Latitude")).alias("latitude"),
        parse_decimal(F.col("Longitude")).alias("longitude"),
    )


def categorize(spark: SparkSession, folder: str) -> DataFrame:
    trimmed = trim_control(F.col("Description"))
    return (
        payments(spark, folder)
        .where(F.col("Description").isNotNull())
        .select("line_id", trimmed.alias("description"), category_of(trimmed).alias("category"))
    )


def event_dates(spark: SparkSession, folder: str) -> DataFrame:
    return (
        decoded(spark, folder)
        .where(F.col("transactionDate").isNotNull())
        .select("part_no", "msg_offset", event_date(F.col("transactionDate")).alias("event_date"))
    )


# --- normalization and quarantine ------------------------------------------------------


def normalize_csv(spark: SparkSession, folder: str) -> DataFrame:
    return transactions(spark, folder)


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    return message_transactions(spark, folder)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_csv_lines(payments(spark, folder), id_col="line_id")


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_from_records(classify_records(decoded(spark, folder)))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder).drop("topic", "msg_time", "value")


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    readable = decoded(spark, folder).where(F.col("corrupt").isNull() & F.col("value").isNotNull())
    return msg.encode_records(readable)


def row_ids(spark: SparkSession, folder: str) -> DataFrame:
    return msg.message_ids(payment_messages(spark, folder))


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    readable = decoded(spark, folder).where(F.col("corrupt").isNull() & F.col("value").isNotNull())
    return export_csv_lines(readable)


def stream_dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    return msg.collapse_deliveries(payment_messages(spark, folder)).select(
        "topic", "part_no", "msg_offset", "msg_time", "value", "deliveries"
    )


def stream_late_rows(spark: SparkSession, folder: str, lateness_seconds: int = 3600) -> DataFrame:
    """Messages whose payment happened more than ``lateness_seconds`` before arrival."""
    d = decoded(spark, folder).where(F.col("transactionDate").isNotNull())
    delay_micros = F.unix_micros("msg_time") - F.unix_micros("transactionDate")
    return d.where(delay_micros > F.lit(lateness_seconds * 1_000_000)).select(
        "part_no",
        "msg_offset",
        "transactionDate",
        "msg_time",
        F.floor(delay_micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def synthetic_transactions(spark: SparkSession, folder: str, n: int | None = None, seed: int = 7) -> DataFrame:
    """Synthetic records drawn from the folder's own names, cities, labels and card types.

    ``n`` defaults to the number of payment lines, so the load grows with the data.
    """
    raw = payments(spark, folder)
    rows = n if n is not None else raw.count()
    return generate(spark, rows, seed, vocabulary=raw)


# --- reports over the validated lines --------------------------------------------------


def transactions_per_city(spark, folder):
    return reports.transactions_per_city(transactions(spark, folder))


def high_value_clients(spark, folder):
    return reports.high_value_clients(transactions(spark, folder))


def clients_in_city(spark, folder):
    return reports.clients_in_city(transactions(spark, folder))


def category_transactions(spark, folder):
    return reports.category_transactions(transactions(spark, folder))


def latest_date(spark, folder):
    return reports.latest_date(transactions(spark, folder))


def last_30_days_as_written(spark, folder):
    return reports.last_30_days_as_written(transactions(spark, folder))


def last_n_days(spark, folder):
    return reports.last_n_days(transactions(spark, folder))


def days_from_latest(spark, folder):
    return reports.days_from_latest(transactions(spark, folder))


def transactions_per_payment_type(spark, folder):
    return reports.transactions_per_payment_type(transactions(spark, folder))


def transactions_per_category(spark, folder):
    return reports.transactions_per_category(transactions(spark, folder))


def daily_transactions(spark, folder):
    return reports.daily_transactions(transactions(spark, folder))


def monthly_client_activity(spark, folder):
    return reports.monthly_client_activity(transactions(spark, folder))


def city_payment_type_counts(spark, folder):
    return reports.city_payment_type_counts(transactions(spark, folder))


def spend_per_card_type(spark, folder):
    return reports.spend_per_card_type(transactions(spark, folder))


def high_value_per_client(spark, folder):
    return reports.high_value_per_client(transactions(spark, folder))


def recent_high_value_clients(spark, folder):
    return reports.recent_high_value_clients(transactions(spark, folder))


def top_clients_per_city(spark, folder):
    return reports.top_clients_per_city(transactions(spark, folder))


def client_activity_span(spark, folder):
    return reports.client_activity_span(transactions(spark, folder))


def namesake_accounts(spark, folder):
    return reports.namesake_accounts(transactions(spark, folder))


def invalid_coordinates(spark, folder):
    return reports.invalid_coordinates(transactions(spark, folder))


def sql_reports(spark, folder):
    return reports.sql_leisure_report(transactions(spark, folder))


def client_join_reports(spark, folder):
    return reports.client_join_report(transactions(spark, folder))


def name_variants(spark, folder):
    return quality.name_variants(transactions(spark, folder))


def city_spelling_variants(spark, folder):
    return quality.city_spelling_variants(payments(spark, folder))


def dedupe_payments(spark, folder):
    return quality.dedupe_payments(payments(spark, folder))


def repair_rejected_lines(spark, folder):
    return repair.repair_rejected_lines(payments(spark, folder))


def rejects_per_source_file(spark, folder):
    return quality.rejects_per_source_file(quarantine_bad_rows(spark, folder))


def arrival_lateness_per_day(spark, folder):
    return quality.arrival_lateness_per_day(decoded(spark, folder))


def quarantine_trend(spark, folder):
    return quality.quarantine_trend(payments(spark, folder), quarantine_bad_rows(spark, folder))


def category_rule_suggestions(spark, folder):
    return quality.category_rule_suggestions(transactions(spark, folder))


def impossible_travel(spark, folder):
    records = decoded(spark, folder).select("topic", "part_no", "msg_offset", "transactionDate", "name", "ccc", "latitude", "longitude")
    return travel.impossible_travel(stored(records, "places"))


def compromised_cities(spark, folder):
    columns = ["topic", "part_no", "msg_offset", "transactionDate", "name", "ccc", "latitude", "longitude", "city"]
    records = stored(decoded(spark, folder).select(*columns), "places")
    return travel.compromised_cities(records, stored(travel.impossible_travel(records), "alerts"))


def holder_running_spend(spark, folder):
    return holders.holder_running_spend(stored(transactions(spark, folder), "transactions"))


def recurring_payments(spark, folder):
    return holders.recurring_payments(transactions(spark, folder))


def overlapping_city_activity(spark, folder):
    return holders.overlapping_city_activity(transactions(spark, folder))


def approx_distinct_clients_per_city(spark, folder):
    return approx.approx_distinct_clients_per_city(transactions(spark, folder))


def approx_amount_quantiles_per_category(spark, folder):
    return approx.approx_amount_quantiles_per_category(transactions(spark, folder))


def approx_top_names(spark, folder):
    return approx.approx_top_names(transactions(spark, folder))


# --- country lookups -------------------------------------------------------------------


def with_country(spark, folder):
    return enriched(spark, folder)


def transactions_per_country(spark, folder):
    """Payments per country, summed over the coordinate lookup: no payment is joined."""
    lookup = geo.counted_lookup(transactions(spark, folder), geo.country_index(shapes(spark, folder)))
    return lookup.groupBy("country").agg(F.sum("_rows").alias("transactionsCount"))


def flat_with_country(spark, folder):
    return reports.flat_with_country(enriched(spark, folder))


def spend_per_country_month(spark, folder):
    return reports.spend_per_country_month(enriched(spark, folder))


def spend_cube(spark, folder):
    return reports.spend_cube(enriched(spark, folder))


def leisure_per_country(spark, folder):
    return geo.leisure_per_country(enriched(spark, folder))


def city_country_counts(spark, folder):
    return geo.city_country_counts(enriched(spark, folder))


def country_lookup_cache(spark, folder):
    return geo.country_lookup(transactions(spark, folder), shapes(spark, folder))


def nearest_country(spark, folder):
    lookup = stored(country_lookup_cache(spark, folder), "countries")
    index = borders.border_index(borders.places_without_country(lookup), shapes(spark, folder))
    return borders.nearest_country(lookup, stored(index, "border-index"))


def shape_profile(spark, folder):
    return geo.shape_profile(shapes(spark, folder))


def row_text(spark, folder):
    rows = enriched(spark, folder)
    return rows.select(F.col("client.id").alias("id"), render_row(rows.schema).alias("text"))


def country_from_replies(spark, folder):
    return replies.country_from_replies(geocode_replies(spark, folder))


def reply_at_payment_time(spark, folder):
    events = replies.replies_as_of_messages(decoded(spark, folder), geocode_replies(spark, folder))
    return replies.reply_at_payment_time(stored(events, "replies-and-messages"))


def with_country_from_replies(spark, folder):
    tx = transactions(spark, folder)
    lookup = replies.reply_lookup(tx, geocode_replies(spark, folder))
    return replies.attach_reply_country(tx, stored(lookup, "reply-countries"))


def distinct_coordinates_to_resolve(spark, folder):
    return replies.coordinates_to_resolve(transactions(spark, folder), geocode_replies(spark, folder))


def reply_outcomes(spark, folder):
    return replies.reply_outcomes(geocode_replies(spark, folder))


# --- batch and speed views together ----------------------------------------------------


def serving_city_counts(spark, folder):
    """Per-city counts of the batch view (CSV lines) and the speed view (messages)."""
    batch = reports.transactions_per_city(transactions(spark, folder)).withColumnRenamed("count", "batch_count")
    speed = reports.transactions_per_city(message_transactions(spark, folder)).withColumnRenamed("count", "speed_count")
    merged = batch.join(speed, "city", "full_outer")
    return merged.select(
        "city",
        F.coalesce("batch_count", F.lit(0)).alias("batch_count"),
        F.coalesce("speed_count", F.lit(0)).alias("speed_count"),
    ).withColumn("total", F.col("batch_count") + F.col("speed_count"))


def result_messages(spark, folder, key_columns=None):
    """Every row of the eight reports as a text message to its report's topic.

    The enriched transactions are stored first, so that the eight reports read their own
    columns of them instead of parsing the lines eight times.
    """
    en = stored(enriched(spark, folder), "enriched")
    tx = geo.without_country(en)
    return publish_rows({r.name: r.compute(tx, en, None) for r in REPORTS}, key_columns=key_columns)


def keyed_result_messages(spark, folder):
    """The same messages, keyed by what each row is about."""
    return result_messages(spark, folder, SUBJECT_COLUMNS)


# --- sinks: write and read back --------------------------------------------------------


def _written(spark: SparkSession, report: DataFrame, label: str, fmt: str) -> DataFrame:
    """``report`` as it reads back, with its own schema, from a new work folder."""
    path = new_work_dir(spark, label)
    write_report(report, path, fmt)
    return read_report(spark, path, fmt, report.schema)


def csv_sink(spark, folder):
    """The leisure report written as CSV with a header and read back unchanged."""
    return _written(spark, category_transactions(spark, folder), "category_transactions", CSV)


def orc_sink(spark, folder):
    """The high-value purchases report written as ORC and read back."""
    return _written(spark, high_value_clients(spark, folder), "high_value_clients", ORC)


def parquet_sink(spark, folder):
    """The nested enriched table and the London report written as Parquet; the
    enriched table read back."""
    _written(spark, clients_in_city(spark, folder), "clients_in_city", PARQUET)
    return _written(spark, enriched(spark, folder), "with_country", PARQUET)
