import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cardlens.llm.queries import word_runs
from cardlens.llm.word_runs import collapse_runs, find_runs


def brute_runs(words):
    """Every stretch that no neighbour extends, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def made_up_words(rng):
    """Letters with few or many repeats, and repeats of repeats with a break between them."""
    letters = "abcde"[: rng.choice([1, 2, 2, 3, 5])]
    kind = rng.randrange(3)
    if kind == 0:
        return [rng.choice(letters) for _ in range(rng.randrange(120))]
    root = [rng.choice(letters) for _ in range(rng.randint(1, 4 if kind == 1 else 30))]
    if kind == 1:
        root = (root * 30)[: rng.randint(1, 70)]
    words = root * rng.randint(2, 4) + [rng.choice("abc")]
    return (words * rng.randint(1, 2))[rng.randrange(3) :]


def test_all_runs_are_found():
    rng = random.Random(11)
    for _ in range(1500):
        words = made_up_words(rng)
        numbers = np.array([0, *(ord(w) for w in words), 1])
        got = [(start - 1, end - 1, period) for start, end, period in find_runs(numbers).tolist()]
        assert got == brute_runs(words), "".join(words)


def test_runs_are_cut_to_one_period(spark):
    # Made up for the test: a run of three words, one too short to count, and none.
    texts = [(1, "so\tx y z x y z x y z x y z x  end"), (2, "no no no"), (3, "all words differ here")]
    got = {r["row"]["doc_id"]: r["found"] for r in collapse_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 13, 3)]
    assert [got[i]["text"] for i in (1, 2, 3)] == ["so x y z end", "no no no", "all words differ here"]


def test_report_of_the_longest_run(spark):
    """Two runs of equal length: the first one is reported, and both are in the digest."""
    text = " ".join(["a b"] * 6 + ["-"] + ["c d e"] * 4)
    row = word_runs(spark.createDataFrame([(7, text)], "doc_id long, text string")).first().asDict()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert row == {
        "doc_id": 7,
        "n_runs": 2,
        "start": 0,
        "length": 12,
        "period": 2,
        "exponent_milli": 6000,
        "runs_sha256": digest("0,12,2\n13,12,3\n"),
        "collapsed_sha256": digest("a b - c d e"),
    }


def test_odd_rows(odd_docs, no_docs):
    found = collapse_runs(odd_docs).select("row.doc_id", "found.*").orderBy("doc_id").collect()
    assert len(found) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["text"] for i in (1, 2, 3, 4)] == ["", "", "", "word"]
    assert [tuple(r) for r in by_id[4]["runs"]] == [(0, 30_000, 1)]
    assert collapse_runs(no_docs).count() == 0
    empty = word_runs(odd_docs).where("doc_id <= 3").select("n_runs", "start", "runs_sha256", F.length("collapsed_sha256").alias("hex")).distinct().collect()
    assert [tuple(r) for r in empty] == [(0, None, hashlib.sha256(b"").hexdigest(), 64)]
