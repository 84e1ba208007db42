"""One lasting table of clients with ids that never change, fed from landing files as they arrive.

A client is one trimmed name with one account number. Each run adds a numbered folder to three tables
under one path and never changes earlier ones (see :mod:`cardlens.plans.runs`):

* ``activity``: for each client of the run its id, payment dates and number of payments;
* ``payments``: the run's payments with their client's id;
* ``files``: the landing files of the run. It is written last and makes the run count.

A client seen before keeps its id. New clients are numbered from the next free id on, over all tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators.holders import HOLDER
from cardlens.operators.joins import split_left_join
from cardlens.operators.normalize import DROP, normalize_csv
from cardlens.operators.repair import flat_transactions
from cardlens.plans.runs import all_runs, complete_runs, next_run
from cardlens.plans.workspace import stored

FILES = "source_file string, run int"
ACTIVITY = "client_id long, name string, ccc long, first_date date, last_date date, transactionsCount long, run int"
PAYMENTS = (
    "id long, name string, ccc long, date date, amount double, description string, category string, creditCardType string, "
    "latitude double, longitude double, city string, client_id long, run int"
)
#: Groups in which new clients are numbered side by side.
GROUPS = 4096


def client_registry(spark: SparkSession, path: str) -> DataFrame:
    """Every client so far: ``client_id, name, ccc, first_date, last_date, transactionsCount``."""
    return complete_runs(spark, f"{path}/activity", ACTIVITY, f"{path}/files").groupBy("client_id", *HOLDER).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("transactionsCount").alias("transactionsCount")
    )


def client_payments(spark: SparkSession, path: str) -> DataFrame:
    """Every payment so far with its ``client_id``."""
    return complete_runs(spark, f"{path}/payments", PAYMENTS, f"{path}/files").drop("run")


def _numbered(clients: DataFrame, start: int) -> DataFrame:
    """``clients`` with ids from ``start`` on without gaps: numbers within groups, after the sizes of the groups before."""
    grouped = clients.withColumn("group", F.pmod(F.xxhash64(*HOLDER), F.lit(GROUPS)))
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    number = F.row_number().over(Window.partitionBy("group").orderBy(*HOLDER))
    offsets = sizes.select("group", before.alias("before"))
    return grouped.join(offsets, "group").withColumn("client_id", start + F.col("before") + number - 1).drop("group", "before")


def add_new_files(raw: DataFrame, path: str, id_col: str = "line_id") -> None:
    """Register the clients of files not loaded before; ``raw`` holds CSV lines with ``source_file``, every file whole.

    Repeated lines each count. Invalid lines are left out. Runs of one table must not overlap.
    """
    spark = raw.sparkSession
    run = next_run(spark, path)
    loaded = all_runs(spark, f"{path}/files", FILES).select("source_file")
    files = stored(raw.select("source_file").distinct().join(loaded, "source_file", "left_anti"), "new-files")
    if files.isEmpty():
        return
    valid = normalize_csv(raw.join(files, "source_file", "left_semi"), id_col=id_col, on_error=DROP)
    payments = stored(flat_transactions(valid), "new-payments")
    seen = payments.groupBy(*HOLDER).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("transactionsCount")
    )
    registered = client_registry(spark, path).select("client_id", *HOLDER)
    matched = stored(seen.join(registered, HOLDER, "left"), "clients")
    next_id = registered.agg(F.coalesce(F.max("client_id"), F.lit(0))).first()[0] + 1
    known, new = matched.where("client_id is not null"), matched.where("client_id is null").drop("client_id")
    clients = stored(known.unionByName(_numbered(new, next_id)), "numbered-clients")
    clients.write.parquet(f"{path}/activity/run={run}")
    lookup = clients.select(*HOLDER, "client_id", F.col("transactionsCount").alias("_rows"))
    split_left_join(payments, lookup, HOLDER).write.parquet(f"{path}/payments/run={run}")
    files.coalesce(1).write.parquet(f"{path}/files/run={run}")
