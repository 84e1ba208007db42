"""Reports kept current from newly arrived files, without reading earlier payments again.

Each run writes what its files add to a numbered folder and names the files last (see
:mod:`cardlens.plans.runs`): a file is counted once, and an interrupted run as if it never was.

* ``counts``: payments per report, group and, where the report covers the last days only, day;
* ``holders``: for each city and day a sketch of the names that paid. Sketches merge without
  counting a name twice, so any span of days can be answered from them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import geo
from cardlens.operators.normalize import DROP, normalize_csv
from cardlens.operators.reports import HOME_CITY, RECENT_DAYS
from cardlens.plans.runs import all_runs, complete_runs, next_run
from cardlens.plans.workspace import stored

FILES = "source_file string, run int"
COUNTS = "report string, grp string, day date, n bigint, run int"
HOLDERS = "city string, day date, names binary, run int"
#: Logarithm of a sketch's cells; the standard error is 0.8 %, and small numbers are exact.
SKETCH_SIZE = 14


def _groups(enriched: DataFrame) -> DataFrame:
    """``report, grp, day`` for each report that counts a payment."""
    name, city = F.col("client.name"), F.col("geolocation.city")
    group = lambda report, grp, day=None: F.struct(F.lit(report).alias("report"), grp.alias("grp"), F.lit(day).cast("date").alias("day"))
    every = F.array(
        group("transactions_per_city", city),
        group("last_n_days", name, F.col("date")),
        group("transactions_per_country", F.col("geolocation.country")),
        group("transactions_per_payment_type", F.col("creditCardType")),
    )
    return enriched.select(F.inline(F.when(city == HOME_CITY, F.array_append(every, group("clients_in_city", name))).otherwise(every)))


def add_new_files(raw: DataFrame, shapes: DataFrame, path: str) -> None:
    """Count the payments of files not counted before; ``raw`` holds CSV lines with ``source_file``, every file whole."""
    spark = raw.sparkSession
    run = next_run(spark, path)
    counted = all_runs(spark, f"{path}/files", FILES).select("source_file")
    files = stored(raw.select("source_file").distinct().join(counted, "source_file", "left_anti"), "new-files")
    if files.isEmpty():
        return
    tx = stored(normalize_csv(raw.join(files, "source_file", "left_semi"), id_col="line_id", on_error=DROP), "new-payments")
    lookup = stored(geo.counted_lookup(tx, geo.country_index(shapes)), "countries")
    groups = _groups(geo.attach_country(tx, lookup)).groupBy("report", "grp", "day")
    groups.agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{path}/counts/run={run}")
    # Sketches leave out empty texts, but an empty name counts like any other.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "client.name"), SKETCH_SIZE).alias("names")
    tx.groupBy(F.col("geolocation.city").alias("city"), F.col("date").alias("day")).agg(sketch).write.parquet(f"{path}/holders/run={run}")
    files.coalesce(1).write.parquet(f"{path}/files/run={run}")


def standing_reports(spark: SparkSession, path: str, days: int = RECENT_DAYS) -> DataFrame:
    """``report, grp, transactionsCount`` over all files so far, as a recount of every payment gives them."""
    counts = complete_runs(spark, f"{path}/counts", COUNTS, f"{path}/files")
    latest = counts.agg(F.max("day")).scalar()
    current = counts.where(F.col("day").isNull() | (F.datediff(latest, F.col("day")) < days))
    return current.groupBy("report", "grp").agg(F.sum("n").alias("transactionsCount"))


def months_and_years(spark: SparkSession, path: str) -> DataFrame:
    """``first_day, last_day`` of every calendar month and year with payments."""
    days = complete_runs(spark, f"{path}/holders", HOLDERS, f"{path}/files").select("day").distinct()
    year = F.trunc("day", "year")
    month = F.struct(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day"))
    whole_year = F.struct(year.alias("first_day"), F.date_sub(F.add_months(year, 12), 1).alias("last_day"))
    return days.select(F.inline(F.array(month, whole_year))).distinct()


def distinct_holders(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """Estimated number of different names that paid in each city in each period, from the sketches alone.

    ``periods`` has ``first_day`` and ``last_day``, both included; periods may overlap.
    """
    sketches = complete_runs(spark, f"{path}/holders", HOLDERS, f"{path}/files")
    days = periods.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    names = F.hll_sketch_estimate(F.hll_union_agg("names")).cast("double").alias("distinct_names")
    return days.join(sketches, "day").groupBy("first_day", "last_day", "city").agg(names)
