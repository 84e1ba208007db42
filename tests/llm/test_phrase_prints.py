import hashlib
import random

import numpy as np

from cardlens.llm import phrase_prints
from cardlens.llm.phrase_prints import Phrases, likeness


def plain_phrases(data):
    seen, phrase = set(), b""
    for k in range(len(data)):
        phrase += data[k : k + 1]
        if phrase not in seen:
            seen.add(phrase)
            phrase = b""
    return seen


def test_phrases_are_those_of_the_plain_parse():
    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choice("abcé ") for _ in range(rng.randint(0, 300)))
        cut = rng.randint(0, len(text))
        hashes = Phrases().add(text[:cut]).copy().add(text[cut:]).hashes[1:]
        assert len(set(hashes)) == len(hashes) == len(plain_phrases(text.encode()))


def test_likeness_estimates_shared_phrases():
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    errors = []
    for share in (0, 20, 50, 80, 100):
        a = " ".join(rng.choices(words, k=1000))
        b = a[: len(a) * share // 100] + " ".join(rng.choices(words, k=1000))[: len(a) - len(a) * share // 100]
        x, y = plain_phrases(a.encode()), plain_phrases(b.encode())
        errors.append(abs(likeness(Phrases().add(a).signature(), Phrases().add(b).signature()) - len(x & y) / len(x | y)))
    assert np.mean(errors) < 0.06 and errors[-1] == 0


def test_every_document_meets_its_next(spark, odd_docs, no_docs):
    rng = random.Random(7)
    rows = {k * 3: "".join(rng.choice("abcd é") for _ in range(rng.randint(0, 90))) for k in rng.sample(range(500), 120)}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    order = sorted(rows)
    for buckets in (1, 7, 200):
        got = {r["doc_id"]: r for r in phrase_prints.edited_text_likeness(docs, buckets).collect()}
        assert sorted(got) == order
        for here, after in zip(order, order[1:] + order[:1], strict=True):
            text, cut = rows[here], len(rows[here]) // 4
            edited = text[: len(text) - cut] + rows[after][:cut]
            assert got[here]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
            assert got[here]["edited_fingerprint"] == Phrases().add(edited).signature().tobytes().hex()
            assert got[here]["near_next"] == likeness(Phrases().add(text).signature(), Phrases().add(rows[after]).signature())
    assert phrase_prints.edited_text_likeness(odd_docs, 5).count() == odd_docs.where("doc_id is not null").count()
    assert phrase_prints.edited_text_likeness(no_docs, 5).count() == 0
    assert phrase_prints.edited_text_likeness(docs.limit(1), 5).first()["near_next"] == 1.0
