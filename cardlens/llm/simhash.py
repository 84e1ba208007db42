"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has one bit per hash bit, set if more than half of the document's
shingles set it. The 64 bits are cut into ``max_distance + 2`` blocks: two
fingerprints that differ in at most ``max_distance`` bits agree in at least two
blocks, so a join on pairs of blocks meets every close pair, and the Hamming
distance decides. Equal fingerprints are merged before the join.

A block value shared by very many different fingerprints would make that join
quadratic. Such fingerprints are linked through the points halfway between them
instead: two fingerprints within ``max_distance`` bits always have a common point
that is within half the distance of both, and a point has few fingerprints around it.
"""

import itertools
from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.llm.texts import annotate, each, settled
from cardlens.operators.joins import split_left_join

BITS = 64
HASH_SEED = 42
#: Different fingerprints that may share a pair of blocks before they are linked through common points.
BUCKET_LIMIT = 48


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint; 0 for a text without words.

    Letters A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; a text with fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fp`` for every row."""

    def start() -> Callable[[list[str]], list[tuple]]:
        return each(lambda text: (fingerprint(text, shingle_words),))

    found = annotate(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "fp bigint", start)
    return found.select("row.id", "found.fp")


def _masks(bits: range, most: int) -> list[int]:
    """All 64-bit masks of at most ``most`` of the given bits, as signed numbers, fewest bits first."""
    masks = [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in itertools.combinations(bits, n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _block_masks(max_distance: int) -> list[int]:
    """For each pair of blocks the mask of their bits."""
    edges = [round(i * BITS / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in itertools.pairwise(edges)]
    masks = [a | b for a, b in itertools.combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _longs(values: list[int]):
    return F.expr(f"array({', '.join(f'{v}L' if v > -(1 << 63) else 'cast(-9223372036854775808 as bigint)' for v in values)})")


def close_links(nodes: DataFrame, max_distance: int = 2, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Edges ``a, b`` that connect the same nodes as all pairs within ``max_distance`` bits.

    ``nodes`` has one row per fingerprint: ``fp`` and its ``node``. Every edge is a close pair.
    """
    keyed = nodes.select("node", "fp", F.posexplode(_longs(_block_masks(max_distance))).alias("blocks", "mask")).select(
        "node", "fp", "blocks", F.col("fp").bitwiseAND(F.col("mask")).alias("value")
    )
    sizes = keyed.groupBy("blocks", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = settled(keyed.join(sizes, ["blocks", "value"]))
    few = shared.where(F.col("size") <= bucket_limit)
    left, right = few.alias("l"), few.alias("r")
    pairs = left.join(
        right,
        (F.col("l.blocks") == F.col("r.blocks"))
        & (F.col("l.value") == F.col("r.value"))
        & (F.col("l.node") < F.col("r.node"))
        & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_distance),
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))

    # Points within the larger half of the distance; those within the smaller half may be a star's centre.
    near, far = max_distance // 2, max_distance - max_distance // 2
    many = shared.where(F.col("size") > bucket_limit).select("node", "fp").distinct()
    around = many.select("node", F.col("fp"), F.explode(_longs(_masks(range(BITS), far))).alias("flip")).select(
        "node", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), (F.bit_count("flip") <= near).alias("central")
    )
    stars = around.groupBy("point").agg(F.min(F.when(F.col("central"), F.col("node"))).alias("a"), F.collect_list("node").alias("around"))
    linked = stars.where("a is not null and size(around) > 1").select("a", F.explode("around").alias("b")).where("a <> b")
    return pairs.unionByName(linked)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id``, ``fp`` and ``component``, the smallest id of its group, itself included.

    Groups are the connected components of fingerprints that differ in at most
    ``max_distance`` bits. Null texts count as empty; all texts without words are
    one group, joined by any fingerprint close to zero. Repeated rows each have a row.
    A null id gets a component only from rows with ids.
    """
    prints = settled(fingerprints(docs, shingle_words, id_col, text_col))
    nodes = settled(prints.groupBy("fp").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("_rows")))
    named = nodes.where("node is not null")
    # Rows that repeat an id with another text give one node to several fingerprints; they are one group.
    groups = connected_components(close_links(named.select("fp", "node"), max_distance))
    lookup = nodes.join(groups, "node", "left").select("fp", "_rows", F.coalesce("component", "node").alias("component"))
    return split_left_join(prints, settled(lookup), ["fp"])
