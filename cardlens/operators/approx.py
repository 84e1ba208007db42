"""Approximate reports built on mergeable sketches (one pass, partial aggregation)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the Theta sketch's nominal entries: exact while a group holds fewer
# distinct values than that, about 0.8% standard error beyond.
THETA_LG_K = 14
# Rank error of the quantile summaries: 1 / accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000
# Frequent-item sketch size; its count error is a few rows per thousand tracked.
TOP_ITEMS_TRACKED = 10_000


def approx_distinct_clients_per_city(tx: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """Estimated distinct client names per city (Theta sketch, merged map-side).

    Sketches skip empty strings, so each name is prefixed with one fixed character;
    the empty name then counts like any other exact string.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(concat('#', client.name), {lg_k}))")
    return tx.groupBy(F.col("geolocation.city").alias("city")).agg(sketch.cast("double").alias("distinct_names"))


def approx_amount_quantiles_per_category(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per category."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return tx.groupBy("category").agg(q.alias("q")).select(
        "category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_names(tx: DataFrame, share: float = 0.01, items_tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """Names making up at least ``share`` of all rows, with estimated counts.

    One aggregation builds a frequent-items sketch and the row count together;
    names are kept when their estimate clears 95% of the threshold, halfway into
    the sketch's error margin.
    """
    k = int(1 / share) + 1
    summary = tx.agg(
        F.expr(f"approx_top_k(client.name, {k}, {items_tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        summary.select(F.explode("top").alias("t"), "n")
        .where(F.col("t.count") >= F.col("n") * (share * 0.95))
        .select(F.col("t.item").alias("name"), F.col("t.count").cast("long").alias("estimated_count"))
    )
