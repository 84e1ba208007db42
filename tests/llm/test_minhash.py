import itertools
import random

import numpy as np

from cardlens.llm import minhash
from cardlens.llm.queries import similar_documents
from tests.llm.test_near_duplicates import brute_components


def plain_set(text, size=2):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts):
    """Size and group of every text, from all pairs."""
    sets = {i: plain_set(t) for i, t in texts}
    linked = [
        (a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    low = brute_components(sets, linked)
    return {i: (len(s), low[i]) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
    return " ".join(words)


def grouped(frame, **options):
    return {r["id"]: (r["n_shingles"], r["component"]) for r in minhash.near_duplicate_sets(frame, **options).collect()}


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    """One large group of edited copies, some of them linked only through others, and many small ones."""
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 2000)
    rng = random.Random(13)
    base = [f"w{k}" for k in range(150)]
    texts = [edited(rng, base, rng.randrange(18)) for _ in range(250)]
    for _ in range(60):
        short = [f"v{rng.randrange(3000)}" for _ in range(rng.randint(1, 60))]
        texts += [edited(rng, short, rng.randrange(4)).upper() for _ in range(rng.randint(1, 4))]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=5))
    got, want = grouped(spark.createDataFrame(rows, "doc_id long, text string")), brute_groups(rows)
    assert got == want
    assert len({c for _, c in want.values()}) > 70


def test_shingles_are_distinct_and_lower_case():
    for text in ["", " \n", "One", "one TWO", "a b a b A b", "É é e f", "a\x0bb\x1cc d"]:
        assert len(minhash.shingle_set(text)) == len(plain_set(text)), text
    assert (minhash.shingle_set("One two THREE") == minhash.shingle_set("one TWO\tthree")).all()
    assert len(minhash.shingle_set("a b c d", shingle_words=3)) == 2


def test_bands_agree_as_often_as_sets_overlap():
    """A band of three minhashes is equal with the third power of the overlap."""
    rng = np.random.default_rng(3)
    equal = []
    for _ in range(300):
        values = np.unique(rng.integers(0, 2**63, 120).astype(np.uint64))
        equal.append(np.mean(minhash.bands(values[:100]) == minhash.bands(values[20:])))
    assert abs(np.mean(equal) - (80 / len(values)) ** 3) < 0.02


def test_odd_rows(spark, odd_docs, no_docs):
    got = minhash.near_duplicate_sets(odd_docs)
    assert got.count() == odd_docs.count()
    by_id = grouped(odd_docs)
    assert [by_id[i] for i in (1, 2, 3)] == [(0, 1), (0, 2), (0, 3)]
    assert by_id[4] == (1, 4)
    assert by_id[6] == by_id[7] == (3, 6)
    assert by_id[None] == (3, None)
    assert grouped(no_docs) == {}
    # Made up for the test: ids that repeat with other texts, one of them empty.
    rows = [(1, "a b c d"), (2, "a b c d"), (2, ""), (2, "u v w x"), (3, "u v w x"), (None, "u v w x"), (7, "k l m"), (7, "n o p")]
    got = minhash.near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["id"] or 0, r["component"]) for r in got.collect()) == [(0, 2), (1, 1), (2, 1), (2, 2), (2, 2), (3, 2), (7, 7), (7, 7)]


def test_one_document_of_a_group_is_kept(spark, scratch):
    rows = [(4, "the same few words"), (9, "The same  few words"), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in similar_documents(spark, scratch).collect())
    assert got == [(4, 3, 4, True), (5, 0, 5, True), (9, 3, 4, False)]
