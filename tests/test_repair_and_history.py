"""Repaired lines and the lasting transaction table, on lines made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from cardlens.operators.repair import beyond_repair, repair_rejected_lines
from cardlens.plans.history import load_new_files, transaction_history
from cardlens.schema import CSV_FIELDS

GOOD = {
    "Transaction_date": "1/2/09 6:17", "Product": "P1", "Price": "10", "Payment_Type": "Visa", "Name": "Ana", "City": "London",
    "Account_Created": "1", "Last_Login": "x", "Latitude": "51.5", "Longitude": "-0.12", "Description": "rent",
}


def lines(spark, changes, files=None):
    rows = [(k, files[k] if files else "a.csv", *[{**GOOD, **change}[f] for f in CSV_FIELDS]) for k, change in enumerate(changes)]
    return spark.createDataFrame(rows, "line_id long, source_file string, " + ", ".join(f"{f} string" for f in CSV_FIELDS))


def test_repairs(spark):
    changes = [
        {}, {"Price": "13,000"}, {"Price": " -1,234,567.5 "}, {"Price": "13,00"}, {"Latitude": "51,5", "Longitude": "\t0,25"},
        {"Latitude": "1,234.5"}, {"Transaction_date": "2/30/09"}, {"Transaction_date": "2009-02-28T99"}, {"Transaction_date": "2009-02-30"},
        {"Account_Created": " 12 "}, {"Account_Created": "12.5"}, {"Name": None}, {"Price": "1,000", "City": None},
    ]
    raw = lines(spark, changes)
    got = {r["id"]: r for r in repair_rejected_lines(raw).collect()}
    assert sorted(got) == [1, 2, 4, 6, 7, 9]
    assert (got[1]["amount"], got[2]["amount"], got[9]["ccc"]) == (13000.0, -1234567.5, 12)
    assert (got[4]["latitude"], got[4]["longitude"]) == (51.5, 0.25)
    assert (got[6]["date"], got[7]["date"]) == (dt.date(2009, 3, 2), dt.date(2009, 2, 28))
    left = {r["line_id"]: (r["field"], r["raw_value"]) for r in beyond_repair(raw).collect()}
    assert left == {3: ("Price", "13,00"), 5: ("Latitude", "1,234.5"), 8: ("Transaction_date", "2009-02-30"),
                    10: ("Account_Created", "12.5"), 11: ("Name", None), 12: ("City", None)}


def test_history_is_the_same_in_any_order_of_files(spark, scratch):
    changes = [{}, {"Name": "Ben"}, {}, {"Name": "ana"}, {"Payment_Type": None}, {"Payment_Type": None}, {"Price": "x"}, {"Name": "Ben"}]
    raw = lines(spark, changes, files=["b", "a", "a", "a", "b", "a", "b", "b"])
    orders = {"at once": ["a b"], "a first": ["a", "b", "b", "a b"], "b first": ["b", "a b"]}
    for name, runs in orders.items():
        path = f"{scratch}/{name}"
        for files in runs:
            load_new_files(raw.where(raw["source_file"].isin(files.split())), path)
        got = sorted((r["id"], r["name"], r["creditCardType"]) for r in transaction_history(spark, path).collect())
        assert got == [(0, "Ana", "Visa"), (1, "Ben", "Visa"), (3, "ana", "Visa"), (4, "Ana", None)], name
        assert [r["line_id"] for r in spark.read.parquet(f"{path}/rejected").collect()] == [6]


def test_an_interrupted_load_leaves_no_trace(spark, scratch):
    raw = lines(spark, [{}, {"Name": "Ben"}], files=["a", "b"])
    load_new_files(raw.where("source_file = 'a'"), scratch)
    before = transaction_history(spark, scratch).collect()
    spark.read.parquet(f"{scratch}/lines/run=0").write.partitionBy("known").parquet(f"{scratch}/lines/run=1")
    assert transaction_history(spark, scratch).collect() == before
    load_new_files(raw, scratch)
    assert transaction_history(spark, scratch).count() == 2


def test_lines_are_parsed_once_in_a_load(spark, scratch):
    parsed = spark.sparkContext.accumulator(0)

    def price(text):
        parsed.add(1)
        return text

    raw = lines(spark, [{}, {"Name": "Ben"}, {"Price": "x"}])
    load_new_files(raw.withColumn("Price", F.udf(price)("Price").alias("Price")), scratch)
    assert parsed.value == 3 and transaction_history(spark, scratch).count() == 2
