import random
import re

import numpy as np
import pytest

from cardlens.llm import personal_data as pd_
from cardlens.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PASSAGE = "the quick brown fox and some other words went over to the lazy dog again, " * 5


@pytest.fixture(scope="module")
def tagger():
    return pd_.train_tagger(pd_.labelled_windows([PASSAGE], 2500))


def plain_spans(text):
    def keeps(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return pd_.in_order([(m.start(), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text) if keeps(k, m.group())])


def test_patterns_equal_the_plain_expressions():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("aZ12390@@..-- +()%,") for _ in range(rng.randint(0, 30)))
        assert pd_.pattern_spans(text) == plain_spans(text), text
    # Made-up card number, address and phone number.
    text = "é 4000 0000 0000 0002, a.b@c.org +1 (555) 010-9999, 300.1.1.1 10.0.0.1"
    assert [s[2] for s in pd_.pattern_spans(text)] == ["card", "email", "phone", "ip"]


def test_tagger_finds_held_out_spans(tagger):
    held_out = pd_.labelled_windows([PASSAGE], 400, seed=99)
    found = pd_.tagged_spans(tagger, [text for text, _ in held_out])
    right = sum(len(set(spans) & set(got)) for (_, spans), got in zip(held_out, found, strict=True))
    assert right > 0.85 * sum(len(spans) for _, spans in held_out)
    assert right > 0.85 * sum(map(len, found))


def test_gradient_is_the_slope_of_the_likelihood():
    model, rng = Tagger(3, hidden=4), np.random.default_rng(0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    codes, tags = rng.integers(0, 98, (6, 2)), rng.integers(0, 3, (6, 2))

    def loss():
        scores, follow = model.scores(codes).astype(float), model.weights["next"]
        total = scores[0]
        for t in range(1, 6):
            total = np.log(np.exp(total[:, :, None] + follow).sum(axis=1)) + scores[t]
        own = sum(scores[t, [0, 1], tags[t]] for t in range(6)) + sum(follow[tags[t], tags[t + 1]] for t in range(5))
        return float((np.log(np.exp(total).sum(axis=1)) - own).mean())

    grad = model._gradient(codes, tags)
    for name, at in (("next", (1, 2)), ("out", (3, 1)), ("f_rec", (1, 5)), ("b_rec", (2, 9)), ("f_in", (codes[2, 0], 3))):
        weights, step = model.weights[name], 1e-2
        weights[at] += step
        up = loss()
        weights[at] -= 2 * step
        down = loss()
        weights[at] += step
        assert abs((up - down) / (2 * step) - grad[name][at]) < 2e-3, name


def test_spans_of_long_texts_do_not_overlap(tagger):
    text = (PASSAGE + " call 555-010-1234 or write x.y@host.org ") * 20
    ((base, spans),) = pd_.find(tagger, [text])
    assert len(base) == 20 and set(base) <= set(spans)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_odd_rows(odd_docs, no_docs, tagger):
    found = pd_.find_personal_data(odd_docs, tagger)
    assert found.where("size(found.base) = 0").count() == odd_docs.count()
    assert pd_.find_personal_data(no_docs, tagger).count() == 0


def test_spans_cut_by_windows_are_joined():
    """A span of any length is whole again, wherever it starts."""
    for length in (10, 60, 130):
        for start in range(100, 150):
            end, parts = start + length, []
            for low in range(0, 400, pd_.STRIDE):
                high = low + pd_.WINDOW
                if max(start, low) < min(end, high):
                    parts.append((max(start, low), min(end, high), "email", 1.0, start < low, end > high))
            assert {span[:3] for span in pd_._joined(parts)} == {(start, end, "email")}
    assert pd_._joined([(5, 9, "ip", 1.0, False, True), (7, 12, "card", 1.0, True, False)]) == []
