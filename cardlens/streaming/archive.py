"""Fold the stream job's many small batch folders into one lasting archive.

Each run takes the batches finished since the run before it. Their transactions go to
``transactions`` by payment month, and their count reports, summed over the batches, to
``counts``. Both count once the run's mark in ``batches`` is written, so an interrupted or
repeated run changes nothing. An archive belongs to one stream checkpoint.

Batch folders are left in place. Those up to :func:`last_archived_batch` may be removed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.plans.registry import ENRICHED, REPORTS
from cardlens.plans.runs import all_runs, complete_runs, next_run
from cardlens.schema import TRANSACTION_SCHEMA
from cardlens.sources.sinks import read_report

# Reports that count rows per group: the column of the group and that of the count.
COUNT_REPORTS = {
    "transactions_per_city": ("city", "count"),
    "clients_in_city": ("name", "transactionsCount"),
    "last_30_days_as_written": ("name", "transactionsCount"),
    "transactions_per_country": ("country", "transactionsCount"),
    "transactions_per_payment_type": ("creditCardType", "transactionsCount"),
}
TRANSACTIONS = (
    "name string, ccc long, date date, amount double, description string, category string, creditCardType string, "
    "latitude double, longitude double, city string, country string, run int, month date"
)
COUNTS = "report string, grp string, transactionsCount long, run int"
FOLDERS = {r.name: (r.folder, r.fmt) for r in REPORTS}


def last_archived_batch(spark: SparkSession, archive: str) -> int:
    """The last batch that the archive holds, or -1."""
    return all_runs(spark, f"{archive}/batches", "last_batch long, run int").agg(F.coalesce(F.max("last_batch"), F.lit(-1))).first()[0]


def _last_finished_batch(spark: SparkSession, checkpoint: str) -> int:
    # The checkpoint keeps one file per finished batch, named by its number, for the latest batches.
    commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select("path")
    return commits.agg(F.max(F.regexp_extract("path", "([0-9]+)$", 1).try_cast("long"))).first()[0]


def _batches(spark: SparkSession, out_dir: str, name: str, schema: str, first: int, last: int) -> DataFrame:
    """A report's rows of some batches; a report that was empty in all batches has no folder."""
    folder, fmt = FOLDERS[name]
    try:
        found = read_report(spark, f"{out_dir}/{folder}", fmt)
    except FileNotFoundError:
        return spark.createDataFrame([], schema)
    return found.where(F.col("batch_id").between(first, last))


def fold_batches(spark: SparkSession, out_dir: str, checkpoint: str, archive: str) -> None:
    """Add the batches that :func:`~cardlens.streaming.jobs.stream_reports` has finished to the archive."""
    first, last = last_archived_batch(spark, archive) + 1, _last_finished_batch(spark, checkpoint)
    if last is None or last < first:
        return
    run = next_run(spark, archive)
    enriched = _batches(spark, out_dir, ENRICHED, TRANSACTION_SCHEMA, first, last)
    flat = enriched.select(
        "client.name", "client.ccc", "date", "amount", "description", "category", "creditCardType", "geolocation.*"
    ).withColumn("month", F.trunc("date", "month"))
    # Rebalancing gathers each month in few files and still splits a month that is too large for one task.
    flat.hint("rebalance", "month").write.partitionBy("month").parquet(f"{archive}/transactions/run={run}")

    counts = [
        _batches(spark, out_dir, name, f"{group} string, {count} long", first, last)
        .groupBy(F.lit(name).alias("report"), F.col(group).alias("grp"))
        .agg(F.sum(F.col(count).cast("long")).alias("transactionsCount"))
        for name, (group, count) in COUNT_REPORTS.items()
    ]
    reduce(DataFrame.unionByName, counts).write.parquet(f"{archive}/counts/run={run}")
    mark = spark.createDataFrame([(last,)], "last_batch long").coalesce(1)
    mark.write.parquet(f"{archive}/batches/run={run}")


def archived_transactions(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived transaction with its country, flattened."""
    return complete_runs(spark, f"{archive}/transactions", TRANSACTIONS, f"{archive}/batches").drop("run", "month")


def archived_counts(spark: SparkSession, archive: str) -> DataFrame:
    """The count reports summed over all archived batches."""
    counts = complete_runs(spark, f"{archive}/counts", COUNTS, f"{archive}/batches")
    return counts.groupBy("report", "grp").agg(F.sum("transactionsCount").alias("transactionsCount"))
