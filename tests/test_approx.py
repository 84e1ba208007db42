from pyspark.sql import functions as F

from cardlens.operators import approx
from cardlens.plans import tables


def test_distinct_names_within_tolerance(spark, data_root):
    tx = tables.transactions(spark, f"{data_root}/sf0.01")
    exact = {r["city"]: r["n"] for r in tx.groupBy(F.col("geolocation.city").alias("city")).agg(F.countDistinct("client.name").alias("n")).collect()}
    for r in approx.approx_distinct_clients_per_city(tx).collect():
        n = exact[r["city"]]
        if n < 100:
            assert r["distinct_names"] == n
        else:
            assert abs(r["distinct_names"] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_root):
    tx = tables.transactions(spark, f"{data_root}/sf0.01")
    amounts = {}
    for r in tx.select("category", "amount").collect():
        amounts.setdefault(r["category"], []).append(r["amount"])
    for r in approx.approx_amount_quantiles_per_category(tx).collect():
        values = sorted(amounts[r["category"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_names_threshold(spark, data_root):
    tx = tables.transactions(spark, f"{data_root}/sf0.01")
    n = tx.count()
    true = {r["name"]: r["c"] for r in tx.groupBy(F.col("client.name").alias("name")).agg(F.count("*").alias("c")).collect()}
    got = {r["name"]: r["estimated_count"] for r in approx.approx_top_names(tx).collect()}
    assert {k for k, c in true.items() if c >= 0.01 * n} <= set(got)
    assert all(true[k] >= 0.009 * n and abs(got[k] - true[k]) <= 0.001 * n for k in got)
