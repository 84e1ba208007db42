"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked if their sets of shingles overlap by at least ``percent`` of their
union. Plain banding takes new minhashes for every table. Here there are two small collections
of bands, and each pair of a left and a right band is a table (Andoni and Indyk, "Efficient
Algorithms for Substring Near Neighbor Problem", 2006; "tensoring"): n * n tables need only
2 * n bands of minhashes.

Texts that share a table key are candidates. Pairing all of them would be quadratic for a
large group of copies, so each is compared with the key's smallest text first. Texts that
are then still apart from the rest of their group are compared with all of it, in blocks of bounded
size. Every comparison is of the full sets, and only texts that are linked leave a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.llm.texts import annotate, each, settled
from cardlens.operators.joins import split_left_join

#: Bands in each collection, and minhashes in a band. A pair that overlaps by 80 percent shares no
#: table key with a probability of 2 * (1 - 0.8 ** 3) ** 12 = 0.0004; at 85 percent, of 0.00002.
BANDS = 12
BAND_HASHES = 3
#: Shingles of a group of candidates that one task compares with as many others.
BLOCK_SHINGLES = 1 << 16
#: Keys of at least this share of all nodes are treated apart; they are sought among every ``SAMPLED``-th node.
HOT_SHARE = 0.001
SAMPLED = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(text: str, shingle_words: int = 2) -> np.ndarray:
    """Sorted hashes of the distinct shingles; none for a text without words.

    Letters A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(len(words), shingle_words)
    if not size:
        return hashes
    shingles = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        shingles = _mixed(shingles + hashes[k : len(words) - size + 1 + k])
    return np.unique(shingles)


def bands(shingles: np.ndarray, count: int = 2 * BANDS, hashes: int = BAND_HASHES) -> np.ndarray:
    """``count`` numbers, each made of the smallest shingle by each of ``hashes`` hash functions."""
    factors = _mixed(np.arange(1, count * hashes + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 1 << 12):
        product = shingles[at : at + (1 << 12), None] * factors
        least = np.minimum(least, (product ^ (product >> np.uint64(32))).min(axis=0))
    band = np.zeros(count, dtype=np.uint64)
    for minhash in least.reshape(count, hashes).T:
        band = _mixed(band + minhash)
    return band.view(np.int64)


def sketches(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, n_shingles, digest, left, right`` for every row; texts with equal sets have equal digests."""

    def sketch(text: str) -> tuple:
        shingles = shingle_set(text, shingle_words)
        every = bands(shingles)
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), every[:BANDS], every[BANDS:]

    def start() -> Callable[[list[str]], list[tuple]]:
        return each(sketch)

    schema = "n_shingles bigint, digest binary, left array<bigint>, right array<bigint>"
    found = annotate(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", schema, start)
    return found.select("row.id", "found.*")


def _table_keys(nodes: DataFrame) -> DataFrame:
    """``node, key``, one row for each pair of a left and a right band."""
    tables = nodes.select("node", "right", F.posexplode("left").alias("i", "u")).select("node", "i", "u", F.posexplode("right").alias("j", "v"))
    return tables.select("node", F.xxhash64("i", "u", "j", "v").alias("key"))


def candidate_stars(nodes: DataFrame) -> DataFrame:
    """``node, center``: each node beside the smallest one of every table key that it shares.

    The nodes of a key meet in one task, in order, and each takes the first. A key of very many
    nodes would keep that task busy, so the smallest nodes of such keys are found with partial
    results and sent to every task beforehand. A sample shows which keys these are; at most
    ``1 / HOT_SHARE`` for each table.
    """
    keyed = _table_keys(nodes)
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(SAMPLED)) == 0)
    often = F.lit(max(2, HOT_SHARE * sample.count()))
    hot = _table_keys(sample).groupBy("key").count().where(F.col("count") >= often).select("key")
    known = settled(keyed.join(F.broadcast(hot), "key").groupBy("key").agg(F.min("node").alias("known")))
    spread = F.when(F.col("known").isNotNull(), F.xxhash64("node"))
    first = F.min("node").over(Window.partitionBy("key", spread).orderBy("node"))
    stars = keyed.join(F.broadcast(known), "key", "left").select("node", F.coalesce("known", first).alias("center"))
    return stars.where("node > center").distinct()


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def linked_pairs(texts: DataFrame, asked: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``a, b``: links between nodes asked about and the members of the same group.

    ``texts`` has ``node, text``; the others have ``grp, node, n_shingles, part``. Nodes of one part
    are not compared. A large group is cut into blocks, and each block of one side meets each of the other.
    """
    volume = lambda side, name: side.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias(name))
    blocks = settled(volume(asked, "asked_blocks").join(volume(members, "member_blocks"), "grp"))
    every = lambda count: F.explode(F.sequence(F.lit(0), (F.col(count) - 1).cast("int")))
    sides = asked.join(blocks, "grp").select("grp", "node", "part", F.lit(0).alias("side"), _block("asked_blocks").alias("x"), every("member_blocks").alias("y"))
    sides = sides.unionByName(
        members.join(blocks, "grp").select("grp", "node", "part", F.lit(1).alias("side"), _block("member_blocks").alias("y"), every("asked_blocks").alias("x"))
    )
    tile = ["grp", "x", "y"]
    spread = settled(sides).join(texts, "node").repartition(*tile).sortWithinPartitions(*tile, "side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_nodes, open_parts, sets = None, [], [], []
        for batch in batches:
            found = []
            for grp, x, y, side, node, part, text in zip(*(batch[c].to_pylist() for c in [*tile, "side", "node", "part", "text"]), strict=True):
                if (grp, x, y) != now:
                    now, open_nodes, open_parts, sets, joined = (grp, x, y), [], [], [], None
                shingles = shingle_set(text or "", shingle_words)
                if not len(shingles):
                    continue
                if side == 0:
                    open_nodes.append(node)
                    open_parts.append(part)
                    sets.append(shingles)
                    continue
                if not sets:
                    continue
                if joined is None:
                    joined, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
                    starts, parts = np.cumsum(sizes) - sizes, np.array(open_parts)
                place = np.minimum(np.searchsorted(shingles, joined), len(shingles) - 1)
                both = np.add.reduceat(shingles[place] == joined, starts, dtype=np.int64)
                close = (100 * both >= percent * (sizes + len(shingles) - both)) & (parts != part)
                found += [(open_nodes[k], node) for k in np.flatnonzero(close)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return spread.select(*tile, "side", "node", "part", "text").mapInArrow(run, "a bigint, b bigint")


def near_duplicate_sets(docs: DataFrame, shingle_words: int = 2, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component`` per document: the component is the smallest id that links lead to, itself included.

    Null texts count as empty. Texts without words have no shingles and are linked with nothing.
    Repeated rows each have a row. Ids should be unique: equal sets stand under their smallest id,
    and different sets that stand under the same id are one group. A null id gets a component
    only from equal sets with ids.
    """
    rows = settled(sketches(docs, shingle_words, id_col, text_col))
    same = rows.where("n_shingles > 0").groupBy("digest")
    nodes = settled(same.agg(F.min(F.struct("id", "n_shingles", "left", "right")).alias("n"), F.min("id").alias("node"), F.count(F.lit(1)).alias("_rows")))
    named = nodes.where("node is not null").select("node", "n.n_shingles", "n.left", "n.right")
    stars = settled(candidate_stars(named))
    sizes = named.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    # How many candidates there are grows with the documents, so their texts are never sought by a broadcast.
    candidates = stars.select("node").unionByName(stars.select(F.col("center").alias("node"))).distinct().hint("merge")
    texts = settled(docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")).join(candidates, "node"))

    members = settled(stars.join(sizes, "node").select(F.col("center").alias("grp"), "node", "n_shingles"))
    centers = stars.select(F.col("center").alias("node")).distinct().join(sizes, "node").select(F.col("node").alias("grp"), "node", "n_shingles")
    own = F.col("node").alias("part")
    links = settled(linked_pairs(texts, centers.select("*", own), members.select("*", own), shingle_words, percent))

    # Within a group, whoever is not connected to its center yet may still be linked to another member.
    parts = settled(connected_components(links))
    grouped = members.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
    of_centers = parts.select(F.col("node").alias("grp"), F.col("component").alias("center_part"))
    grouped = settled(grouped.join(of_centers, "grp", "left").withColumn("apart", F.col("part") != F.coalesce("center_part", "grp")).drop("center_part"))
    mixed = grouped.groupBy("grp").agg(F.count_distinct("part").alias("parts"), F.count_if("apart").alias("n")).where("parts > 1 and n > 0")
    grouped = grouped.join(mixed, "grp", "left_semi")
    late = settled(linked_pairs(texts, grouped.where("apart").drop("apart"), grouped.drop("apart"), shingle_words, percent))
    groups = connected_components(links.unionByName(late))

    lookup = nodes.join(groups, "node", "left").select("digest", "_rows", F.coalesce("component", "node").alias("component"))
    found = split_left_join(rows.select("id", "n_shingles", "digest"), settled(lookup), ["digest"])
    return found.select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
