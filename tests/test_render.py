import datetime as dt

from cardlens.functions.render import row_text
from cardlens.plans.publish import result_messages


def test_rows_render_as_bracketed_text(spark):
    # Made-up rows: nesting, nulls, texts with commas and the forms of numbers.
    rows = [((1, " Ana "), dt.date(2025, 1, 2), 1200.0, None), ((None, "a,b"), None, 1e7, ""), (None, dt.date(1999, 12, 31), 0.0001, "x")]
    frame = spark.createDataFrame(rows, "client struct<id: long, name: string>, date date, amount double, type string")
    texts = [r["t"] for r in frame.select(row_text(frame.schema).alias("t")).collect()]
    assert texts == ["[[1, Ana ],2025-01-02,1200.0,null]", "[[null,a,b],null,1.0E7,]", "[null,1999-12-31,1.0E-4,x]"]


def test_messages_carry_topic_key_and_text(spark):
    cities = spark.createDataFrame([("Rome", 2), (None, 1)], "city string, count long")
    plain = result_messages({"per_city": cities}, topics={"per_city": "cities"})
    assert sorted(tuple(r) for r in plain.collect()) == [("cities", "1", "[Rome,2]"), ("cities", "1", "[null,1]")]
    keyed = result_messages({"per_city": cities}, key_columns={"per_city": "city"})
    assert {(r["key"], r["value"]) for r in keyed.collect()} == {("Rome", "[Rome,2]"), (None, "[null,1]")}
