import os

import pytest

from cardlens.plans.batch import batch_reports
from cardlens.plans.registry import REPORT_NAMES
from cardlens.schema import SHAPES_SCHEMA
from cardlens.sources.sinks import CSV, ORC, PARQUET, read_report, write_report
from tests.edge_rows import LINES, write_csv


def test_csv_round_trip_keeps_spaces_empty_and_null(spark, scratch):
    # Values made up for the test: padded text, tabs, quotes, commas, empty and null.
    rows = [(1, " a ", "", None, 1.5), (2, "\tb,\"c\"", "x", "y", 1e7), (3, "line\nbreak", " ", "", 1e-4)]
    df = spark.createDataFrame(rows, "id long, s string, e string, n string, d double")
    path = f"{scratch}/out"
    write_report(df, path, CSV)
    write_report(df, path, CSV)
    back = read_report(spark, path, CSV, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("fmt", [ORC, PARQUET])
def test_newest_complete_report_counts_and_nothing_is_removed(spark, scratch, fmt):
    df = spark.createDataFrame([("Ana", 1), ("Ana", 1), ("Ben", 2)], "name string, ccc long")
    path = f"{scratch}/{fmt}"
    with pytest.raises(FileNotFoundError):
        read_report(spark, path, fmt)
    os.makedirs(path)
    with open(f"{path}/notes.txt", "w") as file:
        file.write("not a report")
    write_report(df.limit(1), path, fmt)
    write_report(df, path, fmt)
    write_report(df.limit(0), path, fmt)
    os.remove(f"{path}/version=2/_SUCCESS")  # as if that write had been interrupted
    assert sorted(read_report(spark, path, fmt).collect()) == sorted(df.collect())
    write_report(df.where("ccc = 2"), path, fmt)
    assert [tuple(r) for r in read_report(spark, path, fmt).collect()] == [("Ben", 2)]
    assert {"notes.txt", "version=0", "version=3"} <= set(os.listdir(path))


def shapes(spark):
    return spark.createDataFrame([(1, "Kingdom", [[{"lon": -10.0, "lat": 40.0}, {"lon": 10.0, "lat": 40.0}, {"lon": 10.0, "lat": 60.0}, {"lon": -10.0, "lat": 60.0}, {"lon": -10.0, "lat": 40.0}]])], SHAPES_SCHEMA)


def test_batch_job_fails_on_invalid_line_by_default(spark, scratch):
    src = write_csv(f"{scratch}/in", LINES + ["1/2/09,P,10,Visa,Ana,London,1,x,51.5,-0.12,rent"])
    with pytest.raises(ValueError, match="invalid input line"):
        batch_reports(spark, src, f"{scratch}/out", shapes(spark))
    assert not os.path.exists(f"{scratch}/out/transactions_per_city")


def test_batch_job_drop_mode_writes_reports_and_quarantine(spark, scratch):
    src = write_csv(f"{scratch}/in", LINES + ["1/2/09,P,10,Visa,Ana,London,1,x,51.5,-0.12,rent"])
    out = f"{scratch}/out"
    summary = {r["report"]: (r["format"], r["rows"]) for r in batch_reports(spark, src, out, shapes(spark), on_error="drop").collect()}
    assert list(summary) == REPORT_NAMES
    assert summary["transactions_per_city"] == ("csv", 4)
    assert summary["high_value_clients"] == ("orc", 3)
    assert summary["with_country"] == ("parquet", 7)
    (rejected,) = spark.read.parquet(f"{out}/quarantine_bad_rows").collect()
    assert rejected["field"] == "Transaction_date" and rejected["source_file"].endswith(".csv")
    countries = {r["country"]: int(r["transactionsCount"]) for r in read_report(spark, f"{out}/transactions_per_country", CSV).collect()}
    assert countries == {"Kingdom": 5, "N/A": 2}
    for name, (fmt, rows) in summary.items():
        assert read_report(spark, f"{out}/{name}", fmt).count() == rows


def test_batch_job_header_only_input_gives_eight_empty_reports(spark, scratch):
    src = write_csv(f"{scratch}/in", [])
    summary = batch_reports(spark, src, f"{scratch}/out", shapes(spark), on_error="drop").collect()
    assert [(r["report"], r["rows"]) for r in summary] == [(n, 0) for n in REPORT_NAMES]


def test_batch_job_recent_days_switches_to_true_window(spark, scratch):
    src = write_csv(f"{scratch}/in", LINES)
    out = f"{scratch}/out"
    batch_reports(spark, src, out, shapes(spark), on_error="drop", recent_days=30)
    got = {r["name"]: int(r["transactionsCount"]) for r in read_report(spark, f"{out}/last_30_days_as_written", CSV).collect()}
    assert got == {"Ben": 2, "Cy": 1, "Di": 1}


def test_batch_job_requires_existing_input(spark, scratch):
    with pytest.raises(FileNotFoundError):
        batch_reports(spark, f"{scratch}/missing", f"{scratch}/out", shapes(spark))


def test_csv_columns_are_bound_by_each_files_own_header(spark, scratch):
    import csv

    from cardlens.schema import CSV_FIELDS
    from cardlens.sources.csv import csv_scan

    line = {name: f"{name} text" for name in CSV_FIELDS}
    layouts = {"a": CSV_FIELDS, "b": CSV_FIELDS[::-1], "c": ["Extra, column", *CSV_FIELDS], "d": CSV_FIELDS}
    os.makedirs(f"{scratch}/in")
    for name, fields in layouts.items():
        with open(f"{scratch}/in/{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, fields, restval="x")
            writer.writeheader()
            if name != "d":
                writer.writerow(line)
    got = csv_scan(spark, f"{scratch}/in", file_col="source_file")
    assert [r.asDict() for r in got.drop("source_file").collect()] == [line] * 3
    assert {r["source_file"].rpartition("/")[2] for r in got.collect()} == {"a.csv", "b.csv", "c.csv"}


def test_texts_that_look_like_the_null_mark_survive_csv(spark, scratch):
    df = spark.createDataFrame([("\\N", 1), ("\\\\N", 2), ("\\", 3), (None, 4), ("", 5), ("a\\N", 6)], "name string, id long")
    write_report(df, f"{scratch}/out", CSV)
    assert {r["id"]: r["name"] for r in read_report(spark, f"{scratch}/out", CSV, df.schema).collect()} == {r["id"]: r["name"] for r in df.collect()}
