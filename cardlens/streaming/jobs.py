"""Streaming jobs: per-batch reports, running totals, daily and hourly counts.

Every job reads the payment topic (``cardlens.sources.messages.stream_source``),
collapses repeated deliveries of a message by its (topic, partition, offset)
key, checkpoints its progress, and writes outputs of which a replayed micro-batch
puts a new version in place of the old one.

Deduplication is exact: the keys seen so far live in the state store, so a copy
is recognised however late it arrives and however the batches fall, and no
message is ever dropped for being old. The state grows with the number of
distinct messages; on large streams run the session with the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``), which keeps it on
local disk and checkpoints it incrementally.
"""

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.dates import event_date
from cardlens.functions.text import trim_control
from cardlens.operators.geo import country_index, with_country
from cardlens.operators.holders import merge_sessions
from cardlens.operators.normalize import (
    DROP,
    FAIL,
    MESSAGE_KEY,
    classify_records,
    decode_messages,
    facts_with_reasons,
)
from cardlens.plans.publish import result_messages, write_messages
from cardlens.plans.registry import REPORTS, Report
from cardlens.sources.sinks import PARQUET, read_report, write_report
from cardlens.streaming import keyed_table

TRIGGER_INTERVAL = "5 seconds"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
QUARANTINE = "quarantine_bad_messages"
MESSAGES = "result_messages"
LONDON_COUNTS = "clients_in_city"


def deduplicated(messages: DataFrame) -> DataFrame:
    """One row per (topic, part_no, msg_offset) across all micro-batches and restarts."""
    return messages.dropDuplicates(MESSAGE_KEY)


def start_query(
    spark: SparkSession, frame_writer, checkpoint: str, available_now: bool, trigger: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a query over a frame of the session ``spark``. ``state_partitions`` sets the shuffle and state partitions of a
    new checkpoint (they are fixed for its lifetime; a restart keeps the stored
    value); the session's own setting is restored once the query has started."""
    writer = frame_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def stream_id(batch: DataFrame) -> str:
    """The id of the query that runs this micro-batch; it lasts as long as the query's checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_transactions(batch: DataFrame, on_error: str, quarantine_path: str | None):
    """Transactions of one micro-batch of messages, applying the error policy.

    Every record is turned into a transaction row that keeps its reject reason,
    and that frame is persisted, so the micro-batch (and the dedupe state behind
    it) is read once. One aggregate then counts rejected and valid records and,
    per report, the valid rows it would keep; the quarantine is written only when
    something was rejected. Returns (transactions, persisted frame, counts).
    """
    scored = facts_with_reasons(classify_records(decode_messages(batch, dedupe=False))).persist()
    valid = F.col("reject_reason").isNull()
    counts = scored.agg(
        F.count_if(~valid).alias("_rejected"),
        F.count_if(valid).alias("_valid"),
        *[r.present(valid).alias(r.name) for r in REPORTS],
    ).first().asDict()
    rejected = scored.where(~valid)
    if on_error == FAIL:
        if counts["_rejected"]:
            b = rejected.select("part_no", "msg_offset", "reject_reason").head(1)[0]
            scored.unpersist()
            raise ValueError(f"message {b['part_no']}/{b['msg_offset']} rejected: {b['reject_reason']}")
    elif on_error == DROP:
        if counts["_rejected"] and quarantine_path is not None:
            quarantine = rejected.select("part_no", "msg_offset", F.col("reject_reason").alias("reason"), "value")
            write_report(quarantine, quarantine_path, PARQUET)
    else:
        scored.unpersist()
        raise ValueError(f"on_error must be {FAIL!r} or {DROP!r}")
    tx = scored.where(valid).drop("part_no", "msg_offset", "value", "reject_reason")
    return tx, scored, counts


def stream_reports(
    messages: DataFrame,
    shapes: DataFrame,
    out_dir: str,
    checkpoint: str,
    on_error: str = FAIL,
    recent_days: int | None = None,
    publish_format: str | None = PARQUET,
    publish_options: Mapping[str, str] | None = None,
    topics: Mapping[str, str] | None = None,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Compute the eight reports on every micro-batch, write them and publish their rows.

    Each report of batch ``N`` goes to ``batch_id=N`` in its folder under ``out_dir`` (a new version if
    the batch is replayed); a report empty in that batch gets no folder. All rows
    are published in one write per batch (Kafka, or files under
    ``out_dir/result_messages/batch_id=N``). The 30-day report anchors on the
    batch's own latest date. ``available_now=True`` processes what has arrived
    and stops; the next start resumes from the checkpoint.
    """
    index = country_index(shapes).persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        tx, scored, present = batch_transactions(batch, on_error, f"{out_dir}/{QUARANTINE}/batch_id={batch_id}")
        held = [scored]
        try:
            if not present["_valid"]:
                return
            if recent_days is not None:
                present["last_30_days_as_written"] = 1
            enriched = with_country(tx, index=index).persist()
            held.append(enriched)

            def write(report: Report) -> DataFrame | None:
                frame = report.compute(tx, enriched, recent_days).persist()
                held.append(frame)
                if recent_days is not None and report.name == "last_30_days_as_written" and frame.isEmpty():
                    return None
                write_report(frame, f"{out_dir}/{report.folder}/batch_id={batch_id}", report.fmt)
                return frame

            # Small batches spend their time on starting jobs, so the reports are written side by side.
            due = [r for r in REPORTS if present[r.name]]
            with ThreadPoolExecutor(len(REPORTS)) as pool:
                tasks = [pool.submit(inheritable_thread_target(batch.sparkSession)(write), r) for r in due]
                written = {r.name: task.result() for r, task in zip(due, tasks)}
            produced = {name: frame for name, frame in written.items() if frame is not None}
            if publish_format is not None and produced:
                msgs = result_messages(produced, topics)
                path = None if publish_format == "kafka" else f"{out_dir}/{MESSAGES}/batch_id={batch_id}"
                write_messages(msgs, publish_format, path, dict(publish_options or {}))
        finally:
            for frame in held:
                frame.unpersist()

    writer = deduplicated(messages).writeStream.foreachBatch(process)
    return start_query(messages.sparkSession, writer, checkpoint, available_now, trigger, state_partitions)


def _city(col: str = "city") -> F.Column:
    return trim_control(F.col(col))


def city_totals_upsert(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``table_path`` (a keyed table, see :mod:`keyed_table`) holding running
    per-city payment counts and the latest broker time, merged batch by batch."""
    run = uuid.uuid4().hex

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(decode_messages(batch, dedupe=False))
        valid = classified.where(F.col("reject_reason").isNull())
        changes = valid.groupBy(_city().alias("city")).agg(
            F.count(F.lit(1)).alias("transactionsCount"), F.max("msg_time").alias("last_msg_time")
        )
        merge = keyed_table.add_counts("city", "transactionsCount", "last_msg_time")
        keyed_table.upsert(table_path, changes, merge, stream_id(batch), batch_id, run)

    writer = deduplicated(messages).writeStream.foreachBatch(process)
    return start_query(messages.sparkSession, writer, checkpoint, available_now, trigger, state_partitions)


def daily_city_counts(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Payments per (UTC payment day, city), late messages included.

    The counts live in the query's state store (checkpointed); each batch emits
    the rows it changed (update mode) and they replace those rows of the keyed
    table at ``table_path``.
    """
    run = uuid.uuid4().hex
    records = deduplicated(messages)
    classified = classify_records(decode_messages(records, dedupe=False))
    counts = (
        classified.where(F.col("reject_reason").isNull())
        .groupBy(event_date(F.col("transactionDate")).alias("date"), _city().alias("city"))
        .agg(F.count(F.lit(1)).alias("transactionsCount"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert(table_path, batch, keyed_table.replace_rows(["date", "city"]), stream_id(batch), batch_id, run)

    writer = counts.writeStream.outputMode("update").foreachBatch(process)
    return start_query(messages.sparkSession, writer, checkpoint, available_now, trigger, state_partitions)


def hourly_city_counts(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Payments per city in one-hour event-time windows.

    The watermark trails the latest payment time by ``lateness``; a message whose
    payment time is already behind it is dropped, and a window is written once
    (append mode) when the watermark passes its end.
    """
    # Messages are spread by their key before they are parsed, so that a few large files do not hold the work in a few tasks.
    decoded = decode_messages(messages.repartition(*MESSAGE_KEY), dedupe=False)
    classified = classify_records(decoded).where(F.col("reject_reason").isNull())
    timed = classified.select(F.col("transactionDate").alias("event_time"), _city().alias("city"), *MESSAGE_KEY)
    counts = (
        timed.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(MESSAGE_KEY)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "city")
        .agg(F.count(F.lit(1)).alias("transactionsCount"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city", "transactionsCount"
        )
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return start_query(messages.sparkSession, writer, checkpoint, available_now, trigger, state_partitions)


def card_sessions(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    gap_seconds: int = 3600,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Sessions of each holder's payments, by the time of payment; :func:`read_card_sessions` merges them over batches.

    A batch writes the sessions of its own payments. So a late payment, however old, joins or links the
    sessions it belongs to, and no payment needs to be kept.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = classify_records(decode_messages(batch, dedupe=False)).where(F.col("reject_reason").isNull())
        payments = valid.select(
            trim_control(F.col("name")).alias("name"),
            F.col("ccc").cast("long").alias("ccc"),
            F.col("transactionDate").alias("session_start"),
            F.col("transactionDate").alias("session_end"),
            F.lit(1).cast("long").alias("transactionsCount"),
            F.col("price").cast("double").alias("amount_total"),
        )
        write_report(merge_sessions(payments, gap_seconds), f"{out_path}/batch_id={batch_id}", PARQUET)

    writer = deduplicated(messages).writeStream.foreachBatch(process)
    return start_query(messages.sparkSession, writer, checkpoint, available_now, trigger, state_partitions)


def read_card_sessions(spark: SparkSession, out_path: str, gap_seconds: int = 3600) -> DataFrame:
    """The sessions over all batches that :func:`card_sessions` has written with the same gap."""
    return merge_sessions(read_report(spark, out_path, PARQUET).drop("batch_id"), gap_seconds)


def partition_progress(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    trigger: str = TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Per batch and topic partition: distinct messages processed and the last offset.

    Run with ``available_now=True`` as a catch-up job: it processes what has
    arrived, stops, and the next start resumes from the checkpoint.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        summary = batch.groupBy("part_no").agg(
            F.count(F.lit(1)).alias("messages"), F.max("msg_offset").alias("last_offset")
        )
        write_report(summary, f"{out_path}/batch_id={batch_id}", PARQUET)

    writer = deduplicated(messages).writeStream.foreachBatch(process)
    return start_query(messages.sparkSession, writer, checkpoint, available_now, trigger, state_partitions)


def land_messages(
    messages: DataFrame, out_path: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Copy the topic to Parquet files as delivered (repeats included), checkpointed."""
    writer = messages.select("topic", "part_no", "msg_offset", "msg_time", "value").writeStream.format("parquet")
    return start_query(messages.sparkSession, writer.option("path", out_path), checkpoint, available_now, TRIGGER_INTERVAL, state_partitions)
