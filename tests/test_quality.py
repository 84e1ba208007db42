import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlens.operators import quality, reports, travel


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_quarantine_trend(spark):
    files = ["/in/2025/01/02/a.csv", "/in/2025/01/02/b.csv", "/in/2025/01/03/a.csv", "/in/2025/13/40/x.csv", "a.csv"]
    raw = spark.createDataFrame([(f,) for f in files * 2], "source_file string")
    rejected = spark.createDataFrame([(files[0], "Price"), (files[1], "Price"), (files[2], "Price"), (files[2], "Name"), (files[3], "Name")], "source_file string, field string")
    second, third = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    assert rows(quality.quarantine_trend(raw, rejected)) == sorted(
        [(second, "Price", 2, 4, second), (third, "Price", 1, 2, second), (third, "Name", 1, 2, third), (None, "Name", 1, 4, third)], key=str
    )


def test_quarantine_trend_finds_the_rejected_lines_once(spark, capsys):
    raw = spark.createDataFrame([("/in/2025/01/02/a.csv", "Price")], "source_file string, field string")
    # The filter stands for the parsing, so that the plan shows how often it is done.
    quality.quarantine_trend(raw, raw.where(F.col("field").rlike("Pr?ice"))).explain()
    assert capsys.readouterr().out.count("RLIKE") == 1


def test_category_rule_suggestions(spark):
    texts = ["Shopping Mall", "Shopping Mall", "RENT", "life insurance", "", "rent", "car insurace"]
    tx = spark.createDataFrame([(t, 2.0) for t in texts], "description string, amount double")
    assert rows(quality.category_rule_suggestions(tx)) == sorted(
        [("Shopping Mall", 2, 4.0, "Shoping Mall", "Hogar"), ("RENT", 1, 2.0, "rent", "Hogar"), ("life insurance", 1, 2.0, None, None),
         ("", 1, 2.0, None, None), ("car insurace", 1, 2.0, "car insurance", "Seguros")], key=str
    )


def test_spend_per_country_month(spark):
    day = dt.date
    tx = spark.createDataFrame(
        [(("Spain",), day(2025, 1, 2), 5.0), (("Spain",), day(2025, 1, 31), -1.0), (("Spain",), day(2025, 2, 1), 2.0), (("N/A",), day(1850, 3, 4), 1.0)],
        "geolocation struct<country: string>, date date, amount double",
    )
    assert rows(reports.spend_per_country_month(tx)) == sorted(
        [("Spain", day(2025, 1, 1), 2, 4.0), ("Spain", day(2025, 2, 1), 1, 2.0), ("N/A", day(1850, 3, 1), 1, 1.0)], key=str
    )


def test_impossible_travel(spark):
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    # Made-up payments: London, Paris an hour later, New York two hours later, and the same instant elsewhere.
    payments = [("t", 0, 1, " Ana ", 1, at(9), 51.5, -0.12), ("t", 0, 2, "Ana", 1, at(10), 48.85, 2.35), ("t", 0, 0, "Ana", 1, at(12), 40.7, -74.0),
                ("t", 1, 0, "Ana", 1, at(12), 40.7, -74.1), ("t", 1, 1, "Ana", 2, at(12), 0.0, 0.0), ("t", 1, 2, "Ana", 1, at(11), 95.0, 0.0), ("t", 1, 3, None, 1, at(11), 5.0, 0.0)]
    frame = spark.createDataFrame(payments, "topic string, part_no int, msg_offset long, name string, ccc int, transactionDate timestamp, latitude double, longitude double")
    found = {(r["part_no"], r["msg_offset"]): (r["previous_date"], r["distance_km"]) for r in travel.impossible_travel(frame).collect()}
    assert found == {(0, 0): (at(10), pytest.approx(5834, abs=15)), (1, 0): (at(12), pytest.approx(8.4, abs=0.2))}
