"""Skew-aware lookup joins.

A lookup keyed like the facts (one row per key) is attached with a left join.
A plain shuffle join sends every fact row of a key to one task, so a key holding
a third of all rows would stall one task. Keys are therefore split by how many
fact rows carry them: keys with at least ``hot_fraction`` of all rows (at most
``1 / hot_fraction`` of them, so the set has a proven size bound) are broadcast
and attached map-side. In the one shuffle join that follows, the rows of hot
keys carry a salted stand-in key instead (spread evenly, matching nothing), so
no task receives more than its share. The facts are read once for the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 0.001
SALT_BUCKETS = 4096


def key_counts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Fact rows per key; partial counts are combined map-side before the shuffle."""
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def split_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    counts_col: str = "_rows",
    hot_fraction: float = HOT_FRACTION,
    salt: Column | None = None,
) -> DataFrame:
    """``facts LEFT JOIN lookup USING (keys)``, keeping every fact row exactly once.

    ``lookup`` has one row per key and a ``counts_col`` column with the number of
    fact rows carrying that key (see :func:`key_counts`). ``salt`` spreads the
    rows of hot keys in the shuffle; by default a hash of the whole fact row.
    """
    values = [c for c in lookup.columns if c not in keys and c != counts_col]
    total = lookup.agg(F.sum(counts_col)).scalar()
    hot = lookup.where(F.col(counts_col) >= total * F.lit(hot_fraction)).select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys], *[F.col(v).alias(f"_hot_{v}") for v in values], F.lit(True).alias("_hot")
    )
    cond = None
    for k in keys:
        c = facts[k].eqNullSafe(hot[f"_hot_{k}"])
        cond = c if cond is None else cond & c
    tagged = facts.join(F.broadcast(hot), cond, "left").drop(*[f"_hot_{k}" for k in keys])
    is_hot = F.col("_hot").isNotNull()
    spread = salt if salt is not None else F.xxhash64(*[F.col(c) for c in facts.columns])
    bucket = F.pmod(spread, F.lit(SALT_BUCKETS)).cast("string")
    # Join keys: the real key for cold rows, a salted key no lookup row can carry for hot rows.
    probe = tagged.select(
        "*",
        *[F.when(is_hot, F.lit(None)).otherwise(F.col(k)).alias(f"_k_{k}") for k in keys],
        F.when(is_hot, bucket).alias("_salt"),
    )
    cold = lookup.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[F.col(v).alias(f"_cold_{v}") for v in values]).withColumn(
        "_salt", F.lit(None).cast("string")
    )
    on = [probe[f"_k_{k}"].eqNullSafe(cold[f"_k_{k}"]) for k in keys] + [probe["_salt"].eqNullSafe(cold["_salt"])]
    joined = probe.join(cold, on, "left")
    merged = [F.coalesce(F.col(f"_hot_{v}"), F.col(f"_cold_{v}")).alias(v) for v in values]
    return joined.select(*[probe[c] for c in facts.columns], *merged)
