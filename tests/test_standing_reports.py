"""Reports kept current file by file equal those over all payments at once."""

from pyspark.sql import functions as F

from cardlens.operators.normalize import DROP, normalize_csv
from cardlens.plans import standing, tables


def test_any_order_of_files_gives_the_same_reports(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    lines, shapes = tables.payments(spark, folder), tables.shapes(spark, folder)
    # Smaller files than the landing ones, so that there are some for every run.
    lines = lines.withColumn("source_file", F.concat("source_file", (F.col("line_id") % 5).cast("string"))).cache()
    part = F.crc32("source_file") % 3
    results = []
    for name, runs in {"at once": [part >= 0], "in parts": [part == 2, part == 2, part != 0, part >= 0]}.items():
        for arrived in runs:
            standing.add_new_files(lines.where(arrived), shapes, f"{scratch}/{name}")
        results.append(sorted(map(tuple, standing.standing_reports(spark, f"{scratch}/{name}").collect()), key=str))
    assert results[0] == results[1] and len({r[0] for r in results[0]}) == 5

    # Sketches of days answer whole periods.
    path = f"{scratch}/in parts"
    months = standing.months_and_years(spark, path)
    got = {tuple(r)[:3]: r["distinct_names"] for r in standing.distinct_holders(spark, path, months).collect()}
    tx = normalize_csv(lines, id_col="line_id", on_error=DROP).select("client.name", "date", F.col("geolocation.city").alias("city"))
    exact = tx.join(months, F.col("date").between(F.col("first_day"), F.col("last_day"))).groupBy("first_day", "last_day", "city").agg(F.count_distinct("name"))
    want = {tuple(r)[:3]: r[3] for r in exact.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_an_interrupted_run_counts_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    lines, shapes = tables.payments(spark, folder), tables.shapes(spark, folder)
    standing.add_new_files(lines, shapes, scratch)
    before = sorted(map(tuple, standing.standing_reports(spark, scratch).collect()), key=str)
    spark.read.parquet(f"{scratch}/counts/run=0").write.parquet(f"{scratch}/counts/run=1")
    assert sorted(map(tuple, standing.standing_reports(spark, scratch).collect()), key=str) == before
