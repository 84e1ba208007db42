"""Alerts from the payment stream when a holder suddenly spends far more than usual.

What is known of each holder, the number and sum of the payments so far, lies in a keyed table,
and a micro-batch is judged by it. Messages may also arrive before those of an earlier batch.
Then the holder's payments from there on are read again and judged anew, and the newest verdict
on a payment counts. So the alerts do not depend on how the messages fall into batches.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.text import trim_control
from cardlens.operators.alerts import ARRIVAL, arrival, holder_totals, is_alert, merge_totals, with_usual_spend
from cardlens.operators.holders import HOLDER
from cardlens.operators.normalize import MESSAGE_KEY, classify_records, decode_messages
from cardlens.sources.sinks import PARQUET, read_report, write_report
from cardlens.streaming import keyed_table
from cardlens.streaming.jobs import TRIGGER_INTERVAL, deduplicated, start_query, stream_id


def _payments(batch: DataFrame) -> DataFrame:
    valid = classify_records(decode_messages(batch, dedupe=False)).where(F.col("reject_reason").isNull())
    return valid.select(*ARRIVAL, trim_control(F.col("name")).alias("name"), F.col("ccc").cast("long").alias("ccc"), F.col("price").cast("long").alias("price"))


def spend_alerts(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    factor: int = 10,
    min_payments: int = 5,
    available_now: bool = False,
    trigger: str = TRIGGER_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Judge every payment that has ``min_payments`` earlier ones of its holder: more than ``factor`` times their average is an alert.

    ``out_path`` belongs to one checkpoint; :func:`read_spend_alerts` returns the alerts.
    """
    run = uuid.uuid4().hex
    totals_path, log_path = f"{out_path}/holders", f"{out_path}/payments"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if keyed_table.holds(spark, totals_path, stream_id(batch), batch_id):
            return
        paid = _payments(batch).persist()
        added = holder_totals(paid)
        totals = keyed_table.current(spark, totals_path)
        totals = added.where(F.lit(False)) if totals is None else totals
        known = totals.join(paid.groupBy(*HOLDER).agg(F.min(arrival()).alias("since")), HOLDER).persist()
        late = known.where(F.col("last") > F.col("since"))
        judged, opening = paid.withColumn("again", F.lit(False)), known.select(*HOLDER, "payments", "spent")
        earliest = late.agg(F.min(F.unix_micros("since.msg_time"))).first()[0]
        if earliest is not None:
            # The time is checked against the files' statistics, so only batches with later messages are read.
            log = read_report(spark, log_path, PARQUET).where((F.col("batch_id") < batch_id) & (F.col("msg_time") >= F.timestamp_micros(F.lit(earliest))))
            later = log.join(late.select(*HOLDER, "since"), HOLDER).where(arrival() > F.col("since")).select(*paid.columns)
            judged = judged.unionByName(later.withColumn("again", F.lit(True)))
            taken_out = later.groupBy(*HOLDER).agg((-F.count(F.lit(1))).alias("payments"), (-F.sum("price")).alias("spent"))
            opening = opening.unionByName(taken_out)
        alert = is_alert(factor, min_payments).alias("alert")
        verdicts = with_usual_spend(judged, opening).select(*ARRIVAL, *HOLDER, "price", "previous_payments", "usual_amount", alert, "again")
        write_report(verdicts.where("alert or again").drop("again"), f"{out_path}/verdicts/batch_id={batch_id}", PARQUET)
        write_report(paid, f"{log_path}/batch_id={batch_id}", PARQUET)
        keyed_table.upsert(totals_path, added, merge_totals, stream_id(batch), batch_id, run)
        paid.unpersist()
        known.unpersist()

    return start_query(messages.sparkSession, deduplicated(messages).writeStream.foreachBatch(process), checkpoint, available_now, trigger, state_partitions)


def read_spend_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """The alerts over all batches so far, each payment at most once."""
    verdict = F.struct("name", "ccc", F.col("price").cast("double").alias("amount"), "previous_payments", "usual_amount", "alert")
    newest = read_report(spark, f"{out_path}/verdicts", PARQUET).groupBy(*MESSAGE_KEY).agg(F.max_by(verdict, "batch_id").alias("verdict"))
    return newest.where("verdict.alert").select(*MESSAGE_KEY, "verdict.*").drop("alert")
