"""Alerts and countries from the payment stream, on messages and replies made up for the tests."""

import datetime as dt
import json
import random

from cardlens.sources.messages import stream_source
from cardlens.streaming import alerts

START = dt.datetime(2025, 1, 1)
REPLIES = "reply_id long, latitude double, longitude double, fetched_at timestamp, http_status int, body string"


def land(spark, path, batch, rows):
    """From (offset, minutes after the start, holder, price, latitude)."""
    fixed = {"transactionDate": "2025-01-01T10:05:00Z", "ccc": 1, "longitude": 1.0, "city": "Rome", "description": "rent"}
    texts = [("t", 0, n, START + dt.timedelta(minutes=at), json.dumps({**fixed, "name": name, "price": price, "latitude": lat})) for n, at, name, price, lat in rows]
    spark.createDataFrame(texts, "topic string, part_no int, msg_offset long, msg_time timestamp, value string").coalesce(1).write.parquet(f"{path}/part_{batch}")


def test_spend_alerts_do_not_depend_on_the_batches(spark, scratch):
    rng = random.Random(2)
    rows = [(n, rng.randrange(300), rng.choice(["Ana", " Ana", "Ben"]), rng.choice([1, 2, 2, 3] * 6 + [60]), 1.0) for n in range(120)]
    # Exactly ten times the average is no alert.
    rows += [(200 + n, n, "Eva", price, 1.0) for n, price in enumerate([2, 2, 2, 2, 2, 20, 51])]
    want, earlier = set(), {}
    for n, _, name, price, _ in sorted(rows, key=lambda row: (row[1], row[0])):
        paid = earlier.setdefault(name.strip(), [])
        if len(paid) >= 5 and price * len(paid) > 10 * sum(paid):
            want.add((n, name.strip(), float(price), len(paid), sum(paid) / len(paid)))
        paid.append(price)
    assert any(row[1] == "Eva" for row in want) and len(want) > 3

    rng.shuffle(rows)
    for batch in range(3):
        # Some messages are delivered again with the next batch.
        land(spark, f"{scratch}/landing", batch, rows[batch * 50 - 5 * (batch > 0) : batch * 50 + 50])
        source = stream_source(spark, f"{scratch}/landing/part_*")
        alerts.spend_alerts(source, f"{scratch}/out", f"{scratch}/cp", available_now=True).awaitTermination()
    found = alerts.read_spend_alerts(spark, f"{scratch}/out")
    assert sorted((r["msg_offset"], r["name"], r["amount"], r["previous_payments"], r["usual_amount"]) for r in found.collect()) == sorted(want)
