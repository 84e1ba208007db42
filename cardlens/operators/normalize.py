"""Build the nested transaction table from CSV lines or decoded messages.

Both inputs end in the same schema (``cardlens.schema.TRANSACTION_SCHEMA``):
a ``client`` struct, the payment day, amount, trimmed description, category,
the card type exactly as typed, and a ``geolocation`` struct whose country is
empty until a country lookup fills it.

Invalid input fails the job by default (``on_error="fail"``). With
``on_error="drop"`` bad lines are left out of the table and described by the
quarantine functions, so every input line lands in exactly one of the two.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.binding import worked_out
from cardlens.functions.categories import categorize
from cardlens.functions.dates import event_date, parse_payment_date
from cardlens.functions.numbers import parse_decimal, parse_integer
from cardlens.functions.payloads import checked_record, parsed_payload
from cardlens.functions.text import trim_control

FAIL = "fail"
DROP = "drop"

# Order in which CSV fields are validated; the first failing one is reported.
CSV_CHECK_ORDER = [
    "Name",
    "Account_Created",
    "Transaction_date",
    "Price",
    "Description",
    "Latitude",
    "Longitude",
    "City",
]
# Record fields a message must carry to become a transaction, in reporting order.
RECORD_REQUIRED = ["transactionDate", "price", "name", "ccc", "city", "latitude", "longitude", "description"]


def row_ids(df: DataFrame, id_col: str | None = None) -> Column:
    """Id column: the source's key column when it has one, else a unique positive number.

    The fallback is ``monotonically_increasing_id() + 1``: unique across the
    whole DataFrame without a shuffle or a single-task numbering pass. A streaming
    frame has no such numbers and needs a key column.
    """
    if id_col is not None:
        return F.col(id_col).cast("long")
    if df.isStreaming:
        raise ValueError("rows of a streaming frame take their ids from a key column; pass id_col")
    return F.monotonically_increasing_id() + F.lit(1)


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def classify_csv_lines(raw: DataFrame, id_col: str | None = "line_id", keep: Sequence[str] = ()) -> DataFrame:
    """Typed fields of every raw CSV line plus ``reject_field``: the first field that
    does not convert, or null for a valid line. One pass; nothing is dropped. The columns
    ``keep`` are carried along, and so is ``source_file`` where there is one."""
    ccc = parse_integer(F.col("Account_Created"))
    date = parse_payment_date(F.col("Transaction_date"))
    amount = parse_decimal(F.col("Price"))
    lat = parse_decimal(F.col("Latitude"))
    lon = parse_decimal(F.col("Longitude"))
    extra = [F.col(c) for c in ("source_file", *keep) if c in raw.columns]
    typed = raw.select(
        row_ids(raw, id_col if id_col in raw.columns else None).alias("_id"),
        *extra,
        *[F.col(c) for c in CSV_CHECK_ORDER],
        F.col("Payment_Type"),
        ccc.alias("_ccc"),
        date.alias("_date"),
        amount.alias("_amount"),
        lat.alias("_lat"),
        lon.alias("_lon"),
    )
    failure = _first_failure(
        [
            ("Name", F.col("Name").isNull()),
            ("Account_Created", F.col("_ccc").isNull()),
            ("Transaction_date", F.col("_date").isNull()),
            ("Price", F.col("_amount").isNull()),
            ("Description", F.col("Description").isNull()),
            ("Latitude", F.col("_lat").isNull()),
            ("Longitude", F.col("_lon").isNull()),
            ("City", F.col("City").isNull()),
        ]
    )
    return worked_out(typed).withColumn("reject_field", failure)


def _csv_facts(classified: DataFrame, keep: Sequence[str]) -> DataFrame:
    description = trim_control(F.col("Description"))
    return classified.select(
        *keep,
        F.struct(
            F.col("_id").alias("id"),
            trim_control(F.col("Name")).alias("name"),
            F.col("_ccc").alias("ccc"),
        ).alias("client"),
        F.col("_date").alias("date"),
        F.col("_amount").alias("amount"),
        description.alias("description"),
        categorize(description).alias("category"),
        F.col("Payment_Type").alias("creditCardType"),
        F.struct(
            F.col("_lat").alias("latitude"),
            F.col("_lon").alias("longitude"),
            trim_control(F.col("City")).alias("city"),
            F.lit("").alias("country"),
        ).alias("geolocation"),
    )


def keep_valid(df: DataFrame, reason: Column) -> DataFrame:
    """Rows of ``df`` whose ``reason`` is null.

    Written as a zero-or-one-row ``inline`` rather than a filter: a filter would be
    pushed below an input repartition (see ``cardlens.sources.tables.INPUT_PARTITIONS``) and
    run the parsing in the narrow scan; the generator keeps it where it is.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(reason.isNull(), F.array(row)).otherwise(F.array())))


def _guard(df: DataFrame, reason: Column, what: Column) -> DataFrame:
    """Keep the rows, but fail the job at the first row with a non-null ``reason``.

    The check is a filter, so column pruning cannot optimize it away.
    """
    return df.where(
        F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("invalid input "), what, F.lit(": "), reason))).otherwise(
            F.lit(True)
        )
    )


def normalize_csv(raw: DataFrame, id_col: str | None = "line_id", on_error: str = FAIL) -> DataFrame:
    """Nested transaction table from raw CSV lines (every field a string).

    ``client.id`` is ``id_col`` when the input has it, else a unique generated id.
    ``on_error="fail"`` stops at the first invalid line; ``"drop"`` leaves invalid
    lines out (see :func:`quarantine_csv_lines`).
    """
    classified = classify_csv_lines(raw, id_col)
    return facts_from_classified(classified, on_error)


def facts_from_classified(classified: DataFrame, on_error: str = FAIL, keep: Sequence[str] = ()) -> DataFrame:
    """Transactions from :func:`classify_csv_lines` output under an error policy, with its columns ``keep`` in front."""
    if on_error == FAIL:
        checked = _guard(classified, F.col("reject_field"), F.concat(F.lit("line "), F.col("_id").cast("string")))
    elif on_error == DROP:
        checked = keep_valid(classified, F.col("reject_field"))
    else:
        raise ValueError(f"on_error must be {FAIL!r} or {DROP!r}, got {on_error!r}")
    return _csv_facts(checked, keep)


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    """Rejected lines of :func:`classify_csv_lines`: id, file, failing field and its text."""
    raw_value = F.when(F.col("reject_field") == "Name", F.col("Name"))
    for name in CSV_CHECK_ORDER[1:]:
        raw_value = raw_value.when(F.col("reject_field") == name, F.col(name))
    source = F.col("source_file") if "source_file" in classified.columns else F.lit(None).cast("string")
    return classified.where(F.col("reject_field").isNotNull()).select(
        F.col("_id").alias("line_id"),
        source.alias("source_file"),
        F.col("reject_field").alias("field"),
        raw_value.alias("raw_value"),
    )


def quarantine_csv_lines(raw: DataFrame, id_col: str | None = "line_id") -> DataFrame:
    """Every raw CSV line that :func:`normalize_csv` rejects, with the field that failed."""
    return quarantine_from_classified(classify_csv_lines(raw, id_col))


# --- message records -------------------------------------------------------------

MESSAGE_KEY = ["topic", "part_no", "msg_offset"]


def decode_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded payment records, one per distinct message when ``dedupe`` is set.

    Columns: the message position, every record field, and ``corrupt`` holding
    the payload of an unreadable message (null for readable ones).
    """
    if dedupe:
        # A fixed number of partitions: Spark would join small ones into a few, and parsing takes long for their size.
        partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        messages = messages.repartition(partitions, *MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)
    keep = [c for c in ("topic", "part_no", "msg_offset", "msg_time", "value") if c in messages.columns]
    parsed = worked_out(messages.select(*keep, *parsed_payload(F.col("value"))))
    record = checked_record(F.col("typed"), F.col("written"))
    return parsed.select(*keep, record.alias("_r")).select(
        *keep,
        "_r.*",
        F.when(F.col("_r").isNull(), F.col("value")).alias("corrupt"),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Decoded records plus ``reject_reason`` ('unreadable' or 'missing <field>')."""
    reason = F.when(F.col("corrupt").isNotNull() | F.col("value").isNull(), F.lit("unreadable"))
    for name in RECORD_REQUIRED:
        reason = reason.when(F.col(name).isNull(), F.lit(f"missing {name}"))
    return records.withColumn("reject_reason", reason)


def _record_facts(classified: DataFrame, id_col: str | None = None, extra: list[str] | None = None) -> DataFrame:
    description = trim_control(F.col("description"))
    return classified.select(
        *[F.col(c) for c in extra or []],
        F.struct(
            row_ids(classified, id_col).alias("id"),
            trim_control(F.col("name")).alias("name"),
            F.col("ccc").cast("long").alias("ccc"),
        ).alias("client"),
        event_date(F.col("transactionDate")).alias("date"),
        F.col("price").cast("double").alias("amount"),
        description.alias("description"),
        categorize(description).alias("category"),
        F.col("paymentType").alias("creditCardType"),
        F.struct(
            F.col("latitude").alias("latitude"),
            F.col("longitude").alias("longitude"),
            trim_control(F.col("city")).alias("city"),
            F.lit("").alias("country"),
        ).alias("geolocation"),
    )


def facts_from_records(classified: DataFrame, on_error: str = FAIL, id_col: str | None = None) -> DataFrame:
    """Transactions from :func:`classify_records` output under an error policy."""
    if on_error == FAIL:
        what = F.concat_ws("/", F.lit("message"), F.col("part_no").cast("string"), F.col("msg_offset").cast("string"))
        checked = _guard(classified, F.col("reject_reason"), what)
    elif on_error == DROP:
        checked = keep_valid(classified, F.col("reject_reason"))
    else:
        raise ValueError(f"on_error must be {FAIL!r} or {DROP!r}, got {on_error!r}")
    return _record_facts(checked, id_col)


def normalize_records(records: DataFrame, id_col: str | None = None, on_error: str = FAIL) -> DataFrame:
    """Nested transaction table from decoded records (:func:`decode_messages`)."""
    return facts_from_records(classify_records(records), on_error, id_col)


def facts_with_reasons(classified: DataFrame) -> DataFrame:
    """Every classified record as a transaction row, with its message position,
    payload and ``reject_reason`` kept in front (null reason: a valid record)."""
    return _record_facts(classified, None, extra=["part_no", "msg_offset", "value", "reject_reason"])


def quarantine_from_records(classified: DataFrame) -> DataFrame:
    """Rejected messages of :func:`classify_records`: position, reason and payload."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "part_no", "msg_offset", F.col("reject_reason").alias("reason"), "value"
    )


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Every decoded message that cannot become a transaction, with the reason."""
    return quarantine_from_records(classify_records(records))
