import datetime as dt

from pyspark.sql import functions as F

from cardlens.operators.normalize import DROP, classify_records, facts_from_records, normalize_csv
from cardlens.plans import tables
from cardlens.sources import messages as msg
from cardlens.sources.csv import csv_lines, csv_scan, write_csv_lines


def test_decode_rules(spark):
    # Payloads made up for the test.
    payloads = [
        '{"transactionDate":"2025-03-02T00:30:00.000+01:00","price":76,"name":" Ana\\t","ccc":3,"city":"X",'
        '"latitude":1,"longitude":2.5,"description":"rent","extra":true}',
        '{"transactionDate":"2025-03-02T00:30:00Z","price":"76","name":"B"}',
        '{"price":76, "na',
        "",
        None,
        "[1,2]",
        '{"price":1,"price":2}',
    ]
    rows = [("t", 0, i, dt.datetime(2025, 3, 2), "1", p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows + rows[:1], "topic string, part_no int, msg_offset long, msg_time timestamp, msg_key string, value string")
    out = {r["msg_offset"]: r for r in msg.decode_records(df).collect()}
    assert len(out) == 7
    first = out[0]
    assert first["price"] == 76 and first["name"] == " Ana\t" and first["latitude"] == 1.0 and first["corrupt"] is None
    assert first["transactionDate"] == dt.datetime(2025, 3, 1, 23, 30)
    assert out[1]["price"] is None and out[1]["name"] == "B" and out[1]["corrupt"] is None
    assert out[2]["corrupt"] == '{"price":76, "na' and out[2]["name"] is None
    assert out[3]["corrupt"] == "" and out[5]["corrupt"] == "[1,2]"
    assert out[6]["corrupt"] == '{"price":1,"price":2}'
    reasons = {r["msg_offset"]: r["reject_reason"] for r in classify_records(msg.decode_records(df)).collect()}
    assert reasons == {0: None, 1: "missing price", 2: "unreadable", 3: "unreadable", 4: "unreadable", 5: "unreadable", 6: "unreadable"}
    day = facts_from_records(classify_records(msg.decode_records(df)), DROP).collect()[0]["date"]
    assert day == dt.date(2025, 3, 1)


def test_encode_then_decode_round_trip(spark, data_root):
    decoded = tables.decoded(spark, f"{data_root}/sf0.001").where(F.col("corrupt").isNull() & F.col("value").isNotNull())
    fields = ["transactionDate", "product", "price", "paymentType", "name", "city", "ccc", "lastLogin", "latitude", "longitude", "description"]
    encoded = msg.encode_records(decoded.select("part_no", "msg_offset", *fields))
    again = encoded.select(
        F.lit("t").alias("topic"), F.lit(0).alias("part_no"), F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("msg_time"), "value",
    )
    back = msg.decode_records(again).select(*fields)
    assert sorted(back.collect()) == sorted(decoded.select(*fields).collect())


def test_csv_lines_read_back_like_records(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    readable = tables.decoded(spark, folder).where(F.col("corrupt").isNull() & F.col("value").isNotNull())
    write_csv_lines(csv_lines(readable), f"{scratch}/lines")
    from_csv = normalize_csv(csv_scan(spark, f"{scratch}/lines"), id_col=None, on_error=DROP)
    from_records = facts_from_records(classify_records(readable), DROP)
    cols = ["date", "amount", "client.name", "description", "category", "geolocation.city"]
    assert sorted(from_csv.select(*cols).collect()) == sorted(from_records.select(*cols).collect())


def test_message_ids_are_unique_and_positive(spark, data_root):
    ids = tables.row_ids(spark, f"{data_root}/sf0.001")
    n = ids.count()
    assert ids.select("id").distinct().count() == n
    assert ids.where(F.col("id") <= 0).count() == 0
    assert n == tables.payment_messages(spark, f"{data_root}/sf0.001").select("topic", "part_no", "msg_offset").distinct().count()


def test_payloads_are_read_strictly(spark):
    from pyspark.sql import functions as F

    from cardlens.functions.payloads import decode_record, is_json_object

    def decoded(text):
        return spark.createDataFrame([(text,)], "v string").select(decode_record(F.col("v")).alias("r"), is_json_object(F.col("v")).alias("ok")).first()

    for text in ['{"price":1} trailing', '{"price":1}{"price":2}', '{"price":1},{"price":2}', '{"price":1}]', '{"price":1', "[]", "", None]:
        row = decoded(text)
        assert row["ok"] is False and row["r"] is None, text
    wrong = '{"name":12,"city":true,"transactionDate":5,"lastLogin":"2025-01-02T03:04:05","latitude":"NaN","price":"7","longitude":2,"ccc":1.5,"x":1} \n'
    row = decoded(wrong)["r"].asDict()
    assert {k: v for k, v in row.items() if v is not None} == {"longitude": 2.0}
    assert decoded('{"lastLogin":"2025-01-02T03:04:05+01:00"}')["r"]["lastLogin"] is not None


def test_messages_can_be_keyed_by_a_column(spark):
    from cardlens.plans.publish import result_messages

    cities = spark.createDataFrame([(" Rome ", 2), (None, 1), ("", 3)], "city string, count long")
    names = spark.createDataFrame([("Ana", 7)], "name string, ccc long")
    found = result_messages({"a": cities, "b": names}, {"b": "people"}, key_columns={"a": "city"})
    assert {tuple(r) for r in found.collect()} == {("a", " Rome ", "[ Rome ,2]"), ("a", None, "[null,1]"), ("a", "", "[,3]"), ("people", "1", "[Ana,7]")}


def test_payloads_are_parsed_once_whatever_is_kept(spark):
    messages = spark.createDataFrame([], "topic string, part_no int, msg_offset long, msg_time timestamp, msg_key string, value string")
    records = classify_records(msg.decode_records(messages))
    for kept in (records.where("reject_reason is null"), records.where("reject_reason is not null"), records.where("latitude is not null")):
        assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_parsing_is_spread_over_all_partitions_also_of_small_tables(spark, data_root):
    decoded = msg.decode_records(tables.payment_messages(spark, f"{data_root}/sf0.001"))
    assert decoded.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_tables_decode_payloads_as_single_columns_do(spark):
    from cardlens.functions.payloads import decode_record

    # Payloads made up for the test: closing braces in texts and in objects, and more text behind the record.
    payloads = ['{"name":"a}b","price":1}', '{"name":"a}b"}{"price":1}', '{"name":{"x":1},"price":2}', '{"name":"}"} ', '{"price":"1"}', '{"price":1} }', "{}", "}", None]
    rows = [("t", 0, n, p) for n, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, part_no int, msg_offset long, value string").withColumn("msg_time", F.current_timestamp())
    found = {r["msg_offset"]: (r["name"], r["price"], r["corrupt"]) for r in msg.decode_records(df).collect()}
    bad = {n: (None, None, payloads[n]) for n in (1, 5, 7)}
    assert found == {0: ("a}b", 1, None), 2: (None, 2, None), 3: ("}", None, None), 4: (None, None, None), 6: (None, None, None), 8: (None, None, None), **bad}
    single = {r["msg_offset"]: r["r"] for r in df.select("msg_offset", decode_record(F.col("value")).alias("r")).collect()}
    assert {n: r and (r["name"], r["price"]) for n, r in single.items()} == {n: None if n in bad or n == 8 else row[:2] for n, row in found.items()}
