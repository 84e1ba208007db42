"""Streaming jobs over message files landed one by one (one micro-batch per file)."""

import os

import pytest
from pyspark.sql import functions as F

from cardlens.operators import reports
from cardlens.plans import tables
from cardlens.sources.messages import stream_source
from cardlens.sources.sinks import CSV, read_report
from cardlens.streaming import archive, jobs, keyed_table

PARTS = 3


def land(spark, data_root, landing, parts=range(PARTS), drop_london_in=None):
    messages = tables.payment_messages(spark, f"{data_root}/sf0.001")
    for p in parts:
        chunk = messages.where(F.pmod(F.col("msg_offset"), F.lit(PARTS)) == p)
        if p == drop_london_in:
            chunk = chunk.where(~F.coalesce(F.col("value").contains('"city":"London"'), F.lit(False)))
        chunk.coalesce(1).write.parquet(f"{landing}/part_{p}")


def source(spark, landing):
    return stream_source(spark, f"{landing}/part_*", options={"maxFilesPerTrigger": "1"})


def all_messages_transactions(spark, data_root):
    return tables.message_transactions(spark, f"{data_root}/sf0.001")


@pytest.fixture()
def shapes(spark, data_root):
    return tables.shapes(spark, f"{data_root}/sf0.001")


def test_per_batch_reports_add_up_and_restart_adds_nothing(spark, data_root, scratch, shapes):
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    land(spark, data_root, landing, parts=[0, 1])
    jobs.stream_reports(source(spark, landing), shapes, out, cp, on_error="drop", available_now=True).awaitTermination()
    land(spark, data_root, landing, parts=[2])
    jobs.stream_reports(source(spark, landing), shapes, out, cp, on_error="drop", available_now=True).awaitTermination()
    batches = sorted(os.listdir(f"{out}/city_report"))
    jobs.stream_reports(source(spark, landing), shapes, out, cp, on_error="drop", available_now=True).awaitTermination()
    assert sorted(os.listdir(f"{out}/city_report")) == batches
    assert len([b for b in batches if b.startswith("batch_id=")]) == PARTS

    streamed = read_report(spark, f"{out}/city_report", CSV).groupBy("city").agg(F.sum(F.col("count").cast("long")).alias("n"))
    expected = reports.transactions_per_city(all_messages_transactions(spark, data_root))
    assert sorted((r["city"], r["n"]) for r in streamed.collect()) == sorted((r["city"], r["count"]) for r in expected.collect())

    high = spark.read.orc(f"{out}/high_value").select("name", "ccc")
    assert sorted(high.collect()) == sorted(reports.high_value_clients(all_messages_transactions(spark, data_root)).collect())
    enriched = spark.read.parquet(f"{out}/with_country")
    assert enriched.count() == all_messages_transactions(spark, data_root).count()
    countries = spark.read.option("header", True).csv(f"{out}/country_report")
    assert countries.agg(F.sum(F.col("transactionsCount").cast("long"))).first()[0] == enriched.count()
    london = spark.read.parquet(f"{out}/london").groupBy("name").agg(F.sum("transactionsCount"))
    assert sorted(london.collect()) == sorted(reports.clients_in_city(all_messages_transactions(spark, data_root)).collect())
    messages = spark.read.parquet(f"{out}/result_messages").where("topic = 'high_value_clients'")
    assert sorted(r["value"] for r in messages.collect()) == sorted(f"[{r['name']},{r['ccc']}]" for r in high.collect())

    kept = f"{scratch}/archive"
    archive.fold_batches(spark, out, cp, kept)
    archive.fold_batches(spark, out, cp, kept)
    assert archive.last_archived_batch(spark, kept) == PARTS - 1
    flat = enriched.select("client.name", "client.ccc", "date", "amount", "description", "category", "creditCardType", "geolocation.*")
    assert sorted(archive.archived_transactions(spark, kept).collect(), key=str) == sorted(flat.collect(), key=str)
    counts = {r["report"]: r["n"] for r in archive.archived_counts(spark, kept).groupBy("report").agg(F.sum("transactionsCount").alias("n")).collect()}
    assert counts["transactions_per_city"] == counts["transactions_per_country"] == enriched.count()
    topics = {r["topic"] for r in spark.read.parquet(f"{out}/result_messages").select("topic").distinct().collect()}
    assert "transactions_per_city" in topics and "with_country" in topics


def test_empty_report_writes_no_folder(spark, data_root, scratch, shapes):
    landing, out, cp = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/cp"
    land(spark, data_root, landing, drop_london_in=1)
    jobs.stream_reports(source(spark, landing), shapes, out, cp, on_error="drop", available_now=True).awaitTermination()
    city_batches = set(os.listdir(f"{out}/city_report"))
    london_batches = set(os.listdir(f"{out}/london"))
    assert "batch_id=1" in city_batches and "batch_id=1" not in london_batches


def test_report_without_rows_in_a_batch_is_skipped_there_only(spark, scratch, shapes):
    import json

    # Made-up payments: the second batch has none in London.
    base = {"transactionDate": "2025-01-01T10:05:00Z", "price": 1, "name": "Ana", "ccc": 1, "latitude": 1.0, "longitude": 1.0, "description": "rent"}
    for batch, cities in enumerate((["London", "Rome"], ["Rome"], [" London "])):
        rows = [("t", batch, offset, json.dumps({**base, "city": city})) for offset, city in enumerate(cities)]
        frame = spark.createDataFrame(rows, "topic string, part_no int, msg_offset long, value string").withColumn("msg_time", F.current_timestamp())
        frame.coalesce(1).write.parquet(f"{scratch}/landing/part_{batch}")
        jobs.stream_reports(source(spark, f"{scratch}/landing"), shapes, f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    batches = lambda report: sorted(d for d in os.listdir(f"{scratch}/out/{report}") if d.startswith("batch_id="))
    assert batches("city_report") == ["batch_id=0", "batch_id=1", "batch_id=2"]
    assert batches("london") == ["batch_id=0", "batch_id=2"]


def test_fail_mode_stops_the_stream_on_a_bad_message(spark, data_root, scratch, shapes):
    landing = f"{scratch}/landing"
    land(spark, data_root, landing)
    query = jobs.stream_reports(source(spark, landing), shapes, f"{scratch}/out", f"{scratch}/cp", available_now=True)
    with pytest.raises(Exception, match="rejected"):
        query.awaitTermination()


def test_city_totals_upsert_matches_batch_and_replay_changes_nothing(spark, data_root, scratch):
    landing, table, cp = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp"
    land(spark, data_root, landing, parts=[0])
    jobs.city_totals_upsert(source(spark, landing), table, cp, available_now=True).awaitTermination()
    land(spark, data_root, landing, parts=[1, 2])
    jobs.city_totals_upsert(source(spark, landing), table, cp, available_now=True).awaitTermination()
    final = {r["city"]: r["transactionsCount"] for r in keyed_table.current(spark, table).collect()}
    expected = {r["city"]: r["count"] for r in reports.transactions_per_city(all_messages_transactions(spark, data_root)).collect()}
    assert final == expected


def test_hourly_counts_cover_closed_windows_only(spark, scratch):
    import json

    # Made-up payments: two in one hour, one delivered twice, and a much later one that closes their window.
    base = {"transactionDate": None, "price": 1, "name": "Ana", "ccc": 1, "city": " Rome ", "latitude": 1.0, "longitude": 1.0, "description": "rent"}
    times = [(0, "2025-01-01T10:05:00Z"), (1, "2025-01-01T10:59:59Z"), (1, "2025-01-01T10:59:59Z"), (2, "2025-01-03T00:00:00Z")]
    rows = [("t", 0, offset, json.dumps({**base, "transactionDate": at})) for offset, at in times]
    frame = spark.createDataFrame(rows, "topic string, part_no int, msg_offset long, value string").withColumn("msg_time", F.current_timestamp())
    frame.coalesce(1).write.parquet(f"{scratch}/landing/part_0")
    landed = jobs.land_messages(source(spark, f"{scratch}/landing"), f"{scratch}/copy", f"{scratch}/cp0")
    landed.awaitTermination()
    assert spark.read.parquet(f"{scratch}/copy").count() == len(rows)
    jobs.hourly_city_counts(source(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    (window,) = spark.read.parquet(f"{scratch}/out").collect()
    assert (str(window["window_start"]), window["city"], window["transactionsCount"]) == ("2025-01-01 10:00:00", "Rome", 2)


def test_keyed_table_survives_replays_new_checkpoints_and_broken_writes(spark, scratch):
    # Cities and counts made up for the test.
    path = f"{scratch}/kt"
    merge = keyed_table.add_counts("city", "n")
    rows = lambda: sorted(tuple(r) for r in keyed_table.current(spark, path).collect())
    b0 = spark.createDataFrame([("A", 1), ("B", 2)], "city string, n long")
    b1 = spark.createDataFrame([("A", 5), ("C", 1)], "city string, n long")
    assert keyed_table.current(spark, path) is None
    keyed_table.upsert(path, b0, merge, "first", 0, "a")
    keyed_table.upsert(path, b1, merge, "first", 1, "a")
    keyed_table.upsert(path, b1, merge, "first", 1, "a")
    assert rows() == [("A", 6), ("B", 2), ("C", 1)]
    b0.write.parquet(f"{path}/rows/a-2")  # rows of a version that was never completed
    assert rows() == [("A", 6), ("B", 2), ("C", 1)]
    keyed_table.upsert(path, b0, merge, "second", 0, "b")
    assert rows() == [("A", 7), ("B", 4), ("C", 1)]
    for batch in range(1, 9):
        keyed_table.upsert(path, b0, merge, "second", batch, "b")
    assert rows() == [("A", 15), ("B", 20), ("C", 1)]
    folders = [d[0] for d in os.listdir(f"{path}/rows") if not d.startswith(".")]
    assert (folders.count("a"), folders.count("b")) == (3, keyed_table.SLOTS)
    os.rename(f"{path}/marks", f"{path}/old_marks")
    with open(f"{path}/marks", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        keyed_table.upsert(path, b0, merge, "second", 9, "b")


def test_daily_city_counts_keep_state_across_restarts(spark, data_root, scratch):
    landing, table, cp = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp"
    land(spark, data_root, landing, parts=[0, 1])
    jobs.daily_city_counts(source(spark, landing), table, cp, available_now=True).awaitTermination()
    land(spark, data_root, landing, parts=[2])
    jobs.daily_city_counts(source(spark, landing), table, cp, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in keyed_table.current(spark, table).select("date", "city", "transactionsCount").collect())
    tx = all_messages_transactions(spark, data_root)
    want = sorted(tuple(r) for r in tx.groupBy("date", F.col("geolocation.city").alias("city")).count().collect())
    assert got == want


def test_every_stream_of_a_session_has_the_partitions_it_asks_for(spark, data_root, scratch):
    """Also after a stream that runs Python code for each batch."""
    land(spark, data_root, f"{scratch}/landing", parts=[0])
    for k, count in enumerate((3, 5)):
        checkpoint = f"{scratch}/cp{k}"
        jobs.city_totals_upsert(source(spark, f"{scratch}/landing"), f"{scratch}/t{k}", checkpoint, available_now=True, state_partitions=count).awaitTermination()
        assert len([d for d in os.listdir(f"{checkpoint}/state/0") if d.isdigit()]) == count


def test_hourly_counts_parse_messages_after_spreading_them(spark, data_root, scratch, capsys):
    land(spark, data_root, f"{scratch}/landing", parts=[0])
    query = jobs.hourly_city_counts(source(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/cp", available_now=True, state_partitions=3)
    query.awaitTermination()
    query.explain(True)
    plan = capsys.readouterr().out
    # The plan names the last step first.
    assert 0 < plan.index("from_json") < plan.index("RepartitionByExpression [topic")
