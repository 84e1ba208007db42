"""The lasting client table, on lines made up for the tests."""

import datetime as dt

from cardlens.plans.clients import add_new_files, client_payments, client_registry
from tests.test_repair_and_history import lines


def test_ids_last_over_runs_and_interruptions(spark, scratch):
    late, early = {"Transaction_date": "3/1/09 6:17"}, {"Transaction_date": "1/1/08 6:17"}
    changes = [{}, late, {"Name": "Ben"}, {"Name": " Ana "}, early, {"Name": "ana"}, {"Account_Created": "2"}, {"Price": "x", "Name": "Eva"}, {}]
    raw = lines(spark, changes, files=["a", "a", "a", "b", "b", "b", "b", "b", "b"])
    add_new_files(raw.where("source_file = 'a'"), scratch)
    first = {(r["name"], r["ccc"]): r["client_id"] for r in client_registry(spark, scratch).collect()}
    assert set(first) == {("Ana", 1), ("Ben", 1)}

    # A run that stopped before its mark was written leaves no client.
    spark.read.parquet(f"{scratch}/activity/run=0").write.parquet(f"{scratch}/activity/run=1")
    add_new_files(raw, scratch)
    add_new_files(raw, scratch)
    got = {(r["name"], r["ccc"]): r for r in client_registry(spark, scratch).collect()}
    assert {client: row["transactionsCount"] for client, row in got.items()} == {("Ana", 1): 5, ("Ben", 1): 1, ("ana", 1): 1, ("Ana", 2): 1}
    assert {client: got[client]["client_id"] for client in first} == first
    assert len({row["client_id"] for row in got.values()}) == len(got)
    assert (got[("Ana", 1)]["first_date"], got[("Ana", 1)]["last_date"]) == (dt.date(2008, 1, 1), dt.date(2009, 3, 1))

    paid = {r["id"]: r["client_id"] for r in client_payments(spark, scratch).collect()}
    ana, ben = got[("Ana", 1)]["client_id"], got[("Ben", 1)]["client_id"]
    assert paid == {0: ana, 1: ana, 2: ben, 3: ana, 4: ana, 5: got[("ana", 1)]["client_id"], 6: got[("Ana", 2)]["client_id"], 8: ana}
