import itertools
import random

import xxhash
from pyspark.sql import functions as F

from cardlens.llm import simhash
from cardlens.llm.components import connected_components


def brute_components(nodes, edges):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def brute_fingerprint(text, words=3):
    parts = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        parts = parts.replace(c, " ")
    parts = [p for p in parts.split(" ") if p]
    if not parts:
        return 0
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_random_graphs_chains_and_hubs(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges += [(1000 + k, 1001 + k) for k in range(60)] + [(2000, 2001 + k) for k in range(400)] + [(5, 5), (7, None)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    known = [e for e in edges if e[1] is not None]
    want = brute_components({n for e in known for n in e}, known)
    assert got == {n: c for n, c in want.items() if n != c}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_fingerprint_is_the_bitwise_majority():
    for text in ["", " \n", "One", "one TWO", "a b c", "a b c a b c d", "É é ÀB c d e f", "x " * 20_000, "a\x0bb\x0cc\x1cd e f"]:
        assert simhash.fingerprint(text) % (1 << 64) == brute_fingerprint(text), text[:20]


def test_links_connect_what_all_pairs_connect(spark):
    """Also where a block value is shared by more fingerprints than the plain join takes."""
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for center in list(prints)[:6]:
        prints |= {center ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(25)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    rows = list(enumerate(signed))
    for distance, limit in ((2, 48), (2, 3), (1, 3)):
        close = {(a, b) for (a, x), (b, y) in itertools.combinations(rows, 2) if ((x ^ y) % (1 << 64)).bit_count() <= distance}
        links = simhash.close_links(spark.createDataFrame(rows, "node long, fp long"), distance, limit)
        found = {tuple(sorted(r)) for r in links.collect()}
        assert found <= close
        assert brute_components(range(len(rows)), found) == brute_components(range(len(rows)), close)


def test_groups_of_odd_rows(odd_docs, no_docs):
    groups = simhash.near_duplicate_groups(odd_docs)
    rows = groups.select("id", "component").collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["id"]: r["component"] for r in rows}
    assert by_id[1] == by_id[2] == by_id[3] == 1
    assert by_id[6] == by_id[7] == 6
    assert by_id[5] == 5
    assert groups.where(F.col("id").isNull()).count() == 1
    assert simhash.near_duplicate_groups(no_docs).count() == 0
