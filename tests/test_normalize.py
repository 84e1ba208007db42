import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlens.operators import reports
from cardlens.operators.normalize import DROP, classify_csv_lines, normalize_csv, quarantine_csv_lines
from tests.edge_rows import LINES, raw_lines

D = dt.date


def facts(spark, scratch, lines=LINES):
    raw = raw_lines(spark, scratch, lines).withColumn("line_id", F.monotonically_increasing_id() + 1)
    return normalize_csv(raw, id_col="line_id", on_error=DROP)


def test_csv_scan_keeps_text_exactly(spark, scratch):
    rows = raw_lines(spark, scratch).collect()
    assert len(rows) == 7
    assert rows[0]["Name"] == " Ana " and rows[0]["City"] == "London  "
    assert rows[5]["Payment_Type"] is None
    assert rows[6]["Payment_Type"] == "Visa "


def test_dates_and_categories_in_line_order(spark, scratch):
    rows = facts(spark, scratch).orderBy("client.id").collect()
    assert [r["date"] for r in rows] == [
        D(2009, 1, 2), D(2009, 3, 1), D(2009, 3, 2), D(2009, 3, 31), D(2009, 3, 15), D(1995, 12, 31), D(2009, 3, 20)
    ]
    assert [r["category"] for r in rows] == ["Ocio", "Hogar", "Otros", "Ocio", "Seguros", "Otros", "Hogar"]


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_reports_on_edge_rows(spark, scratch):
    tx = facts(spark, scratch)
    assert _as_dict(reports.transactions_per_city(tx), "city", "count") == {"London": 2, "Madrid": 2, "Ottawa": 2, "london": 1}
    assert sorted(tuple(r) for r in reports.high_value_clients(tx).collect()) == [("Ana", 1), ("Ben", 3), ("Ben", 3)]
    assert _as_dict(reports.clients_in_city(tx), "name", "transactionsCount") == {"Ana": 2}
    leisure = reports.category_transactions(tx).collect()
    assert sorted(r["id"] for r in leisure) == [1, 4] and all(r["country"] == "" for r in leisure)
    assert reports.latest_date(tx).collect()[0][0] == D(2009, 3, 31)
    assert _as_dict(reports.last_30_days_as_written(tx), "name", "transactionsCount") == {"Ana": 2, "Ben": 2, "Cy": 1, "Di": 2}
    assert _as_dict(reports.last_n_days(tx), "name", "transactionsCount") == {"Ben": 2, "Cy": 1, "Di": 1}
    per_type = {r["creditCardType"]: r["transactionsCount"] for r in reports.transactions_per_payment_type(tx).collect()}
    assert per_type == {"Visa": 2, "Amex": 2, "Mastercard": 1, "Visa ": 1, None: 1}


@pytest.mark.parametrize(
    "line, field",
    [
        ("1/2/09 6:17,P,\"13,000\",Visa,Ana,London,1,x,51.5,-0.12,rent", "Price"),
        ("1/2/09 6:17,P,10,Visa,Ana,London,12.5,x,51.5,-0.12,rent", "Account_Created"),
        ("1/2/09 6:17,P,10,Visa,,London,1,x,51.5,-0.12,rent", "Name"),
        ("1/2/09,P,10,Visa,Ana,London,1,x,51.5,-0.12,rent", "Transaction_date"),
        ("1/2/09 6:17,P,10,Visa,Ana,London,1,x,\"51,5\",-0.12,rent", "Latitude"),
    ],
)
def test_invalid_lines_are_quarantined_with_their_field(spark, scratch, line, field):
    raw = raw_lines(spark, scratch, [line]).withColumn("line_id", F.lit(9).cast("long"))
    rejected = quarantine_csv_lines(raw).collect()
    assert [(r["line_id"], r["field"]) for r in rejected] == [(9, field)]
    assert normalize_csv(raw, on_error=DROP).count() == 0


def test_fail_mode_stops_on_first_invalid_line(spark, scratch):
    raw = raw_lines(spark, scratch, [LINES[0], "1/2/09,P,10,Visa,Ana,London,1,x,51.5,-0.12,rent"])
    with pytest.raises(Exception, match="invalid input"):
        normalize_csv(raw, id_col=None).count()


def test_empty_input_gives_empty_reports_and_epoch(spark, scratch):
    tx = facts(spark, scratch, [])
    assert tx.count() == 0
    assert reports.transactions_per_city(tx).count() == 0
    assert reports.latest_date(tx).collect()[0][0] == D(1970, 1, 1)


def test_every_line_lands_in_table_or_quarantine(spark, data_root):
    from cardlens.plans import tables

    folder = f"{data_root}/sf0.001"
    total = tables.payments(spark, folder).count()
    assert tables.transactions(spark, folder).count() + tables.quarantine_bad_rows(spark, folder).count() == total


def test_rejected_lines_are_parsed_once(spark, scratch):
    """Finding the rejected lines takes no more parsing than reading the fields."""
    raw = raw_lines(spark, scratch)
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    parsed = lambda frame: frame._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(")
    try:
        assert parsed(quarantine_csv_lines(raw, None)) == parsed(classify_csv_lines(raw, None)) > 0
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
