import random

import numpy as np

from cardlens.llm import decontamination


def plain_edits(segment, stretch):
    before = [0] * (len(stretch) + 1)
    for i, x in enumerate(segment, 1):
        now = [i]
        for j, y in enumerate(stretch, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return min(before)


def plain_edits_of_all(segments, stretch):
    """``plain_edits`` of many segments at once."""
    sizes = np.array([len(s) for s in segments])
    letters = np.zeros((len(segments), sizes.max()), np.int64)
    for row, segment in zip(letters, segments, strict=True):
        row[: len(segment)] = segment
    stretch, step = np.array(stretch, np.int64), np.arange(len(stretch) + 1, dtype=np.int16)
    before, least = np.zeros((len(segments), len(step)), np.int16), np.zeros(len(segments), np.int64)
    for i in range(letters.shape[1]):
        now = before + np.int16(1)
        now[:, 1:] = np.minimum(now[:, 1:], before[:, :-1] + (letters[:, i, None] != stretch))
        before = np.minimum.accumulate(now - step, axis=1) + step
        least = np.where(sizes == i + 1, before.min(axis=1), least)
    return least.tolist()


def edited(rng, letters, edits, alphabet):
    letters = list(letters)
    for _ in range(edits):
        k = rng.randrange(len(letters))
        letters[k : k + 1] = rng.choice([[], [rng.choice(alphabet)], [rng.choice(alphabet), letters[k]]])
    return letters


def test_banded_alignment_equals_the_full_one():
    rng = random.Random(1)
    for _ in range(500):
        segment = [rng.choice("abcd") for _ in range(40)]
        ends = [[rng.choice("abcd") for _ in range(rng.randint(0, 6))] for _ in range(2)]
        stretch = ends[0] + edited(rng, segment, rng.randint(0, 5), "abcdx") + ends[1]
        edits, found = plain_edits(segment, stretch), decontamination.edits_within(segment, stretch, 4)
        assert (found[0] if found else None) == (edits if edits <= 4 else None)
        assert plain_edits_of_all([list(map(ord, segment))], list(map(ord, stretch))) == [edits]


def test_every_segment_within_its_budget_is_found():
    """Against the edit distance of each segment to the whole text."""
    rng = random.Random(2)
    make = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    items = [(k, make(rng.randint(20, 250))) for k in range(30)]
    index = decontamination.Index(items)
    for _ in range(60):
        number, text = rng.choice(items)
        document = make(rng.randint(0, 200)) + "".join(edited(rng, text, rng.randint(0, 12), "xyz")) + make(rng.randint(0, 200))
        edits = plain_edits_of_all(index.segments, list(map(ord, document)))
        near = {i for i, e, k in zip(index.item, edits, index.most, strict=True) if e <= k}
        assert {m.item for m in index.matches(document)} == near


def test_verbatim_quotes_are_found_wherever_they_start():
    rng = random.Random(4)
    make = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    items = [make(n) for n in (79, 83, 200, 237)]
    index = decontamination.Index(enumerate(items))
    for number, item in enumerate(items):
        for length in (75, 80, 100):
            for start in range(len(item) - length + 1):
                before, quote = make(150), item[start : start + length]
                (found,) = decontamination.passages(index.matches(before + quote + make(150)))
                assert found.item == number, (number, length, start)
                # The segments at the quote's ends may take in a few letters beside it.
                assert 140 <= found.start <= 155 and -5 <= found.end - 150 - length <= 10


def test_texts_that_end_inside_an_item():
    item = "".join(random.Random(5).choice("abcdefghijklmnopqrstuvwxyz") for _ in range(200))
    index = decontamination.Index([(1, item)])
    for length in range(101):
        assert bool(index.matches(item[:length])) == bool(index.matches(item[200 - length :])) == (length >= 75), length


def test_short_items_are_found_whole_between_word_edges():
    index = decontamination.Index([(1, "Who wrote Hamlet?"), (2, "Oslo"), (3, "?"), (4, "the capital of France is it")])
    found = lambda text: [(m.item, text[m.start : m.end]) for m in index.matches(text)]
    assert found("Oslo: who  wrote\nHamlet") == [(2, "Oslo"), (1, "who  wrote\nHamlet")]
    assert found("Oslos, noslo, who wrote Hamlets") == found("") == found("?!") == []
    assert found("So the capital of France is it.") == [(4, "the capital of France is it")]
    assert [m.item for m in decontamination.Index([(1, "Who wrote Hamlet?"), (2, "Oslo")], least_chars=5).matches("Oslo. Who wrote Hamlet?")] == [1]


def test_spacing_case_and_place(spark):
    item = "The first passage of a benchmark item, which somebody copied into a page of their own."
    benchmark = spark.createDataFrame([(3, item), (4, None), (5, ""), (None, "tiny")], "item_id long, text string")
    text = "é before. " + item.upper().replace(" ", "\n ") + " after"
    (found,) = decontamination.find_passages(spark.createDataFrame([(text,)], "text string"), benchmark)
    (passage,) = found.first()["found"]["passages"]
    assert passage["item_id"] == 3 and passage["edits"] == 0
    assert text[passage["start"] : passage["end"]] == item.upper().replace(" ", "\n ")[:-1]


def test_odd_rows_and_slices(spark, odd_docs, no_docs):
    items = [(k, f"{k} same words here again and then {k * 7} some more words that make it long enough {k}") for k in range(9)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_docs.select("text").unionByName(benchmark.select("text"))
    results = decontamination.find_passages(docs, benchmark, slice_chars=200)
    assert len(results) > 1
    hits = [p["item_id"] for r in results for row in r.collect() for p in row["found"]["passages"]]
    assert set(hits) == set(range(9))
    (none,) = decontamination.find_passages(no_docs, benchmark.limit(0))
    assert none.count() == 0
