"""One lasting transaction table, fed from landing files as they arrive.

Each run adds a numbered folder to three tables under one path and never changes earlier ones:

* ``lines``: a row per new payment, keyed by a digest of its CSV fields. A payment that an
  earlier run already holds adds only its key and id (``known``), and only where that id is smaller;
* ``rejected``: lines that do not convert, with the field that fails;
* ``files``: the landing files of the run. It is written last and makes the run count, so an
  interrupted run is as if it never was.

A file in ``files`` is not loaded again (see :mod:`cardlens.plans.runs`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.normalize import DROP, classify_csv_lines, facts_from_classified, quarantine_from_classified
from cardlens.operators.repair import flat_transactions
from cardlens.plans.runs import all_runs, complete_runs, next_run
from cardlens.plans.workspace import stored
from cardlens.schema import CSV_FIELDS

FILES = "source_file string, run int"
LINES = (
    "line_key binary, id long, name string, ccc long, date date, amount double, description string, category string, "
    "creditCardType string, latitude double, longitude double, city string, run int, known boolean"
)


def line_key(fields: list[str] = CSV_FIELDS) -> F.Column:
    """SHA-256 of a line's fields as JSON: equal for copies only, null being equal to null."""
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def transaction_history(spark: SparkSession, path: str) -> DataFrame:
    """The table after the runs so far: one row per payment, under the smallest id of its copies."""
    lines = complete_runs(spark, f"{path}/lines", LINES, f"{path}/files")
    smaller = lines.where("known").groupBy("line_key").agg(F.min("id").alias("_smaller"))
    found = lines.where("not known").join(smaller, "line_key", "left")
    return found.withColumn("id", F.least("id", "_smaller")).drop("_smaller", "run", "known")


def load_new_files(raw: DataFrame, path: str, id_col: str = "line_id") -> None:
    """Add the lines of files not loaded before to the table at ``path``.

    ``raw`` holds CSV lines with ``source_file`` and a unique ``id_col``; every file must be
    whole. Copies are lines equal in every CSV field, wherever they arrive.
    """
    spark = raw.sparkSession
    run = next_run(spark, path)
    loaded = all_runs(spark, f"{path}/files", FILES).select("source_file")
    files = stored(raw.select("source_file").distinct().join(loaded, "source_file", "left_anti"), "new-files")
    if files.isEmpty():
        return
    keyed = raw.join(files, "source_file", "left_semi").withColumn("line_key", line_key())
    # Stored, since both tables below are made from it and would each parse every line.
    classified = stored(classify_csv_lines(keyed, id_col, keep=["line_key"]), "parsed-lines")
    quarantine_from_classified(classified).write.parquet(f"{path}/rejected/run={run}")

    # Copies share all fields, so the first of each by id stands for them.
    valid = facts_from_classified(classified, DROP, keep=["line_key"])
    payments = flat_transactions(valid, keep=["line_key"])
    row = F.struct(*[c for c in payments.columns if c != "line_key"])
    first = payments.groupBy("line_key").agg(F.min(row).alias("row")).select("line_key", "row.*")

    held = transaction_history(spark, path).select("line_key", F.col("id").alias("_held"))
    matched = first.join(held, "line_key", "left").where("_held is null or id < _held").withColumn("known", F.col("_held").isNotNull())
    details = [c for c in first.columns if c not in ("line_key", "id")]
    added = matched.select("line_key", "id", *[F.when(~F.col("known"), F.col(c)).alias(c) for c in details], "known")
    added.write.partitionBy("known").parquet(f"{path}/lines/run={run}")
    files.coalesce(1).write.parquet(f"{path}/files/run={run}")
