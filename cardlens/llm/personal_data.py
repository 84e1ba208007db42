"""Personal data in texts: exact patterns, and a trained character tagger for what they miss.

The patterns find well-formed e-mail addresses, IPv4 addresses, payment card numbers
and international phone numbers. The tagger (:mod:`cardlens.llm.tagger`) adds the same
kinds written otherwise, such as a phone number without country code. It reads
overlapping windows; every window is decoded by itself, and the spans of all windows
of a text are then reconciled at once into the best set that does not overlap.

All four kinds contain a digit or an at sign (or a bracketed "at"), so windows without
one are not decoded.
"""

import random
import re

import numpy as np
from pyspark.sql import DataFrame

from cardlens.llm.tagger import Tagger, encode
from cardlens.llm.texts import annotate

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48

_MARK = re.compile("[0-9@]")
_BRACKETED_AT = ("(at)", "[at]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match never starts inside a run of digits: the match before it would have taken them all.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")
# An address that the tagger may add: a name, an at sign in some writing, and a host with a dot.
_WRITTEN_ADDRESS = re.compile(r"\S+ ?(?:@|\(at\)|\[at\]) ?\S+ ?(?:\.|\[dot\]|\(dot\)) ?\S+")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    """The check that a span must pass, however it is written."""
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "email":
        return bool(_WRITTEN_ADDRESS.fullmatch(found))
    digits = _NOT_DIGIT.sub("", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def _emails(text: str) -> list[Span]:
    """Leftmost non-overlapping addresses, looking only around at signs."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free, "email"))
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and then in the order of ``KINDS``."""
    if not _MARK.search(text):
        return []
    found = _emails(text)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def labelled_windows(passages: list[str], count: int, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Windows of ordinary text with made-up personal data set into them, and where it stands.

    Numbers and identifiers that are not personal data are set in as well, unlabelled.
    """
    rng = random.Random(seed)
    passages = [p for p in passages if len(p) >= 2 * WINDOW and not _MARK.search(p)] or ["and so on " * 40]
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefghijklmnoprstuvwy") for _ in range(rng.randint(3, 9)))

    def email() -> str:
        user = rng.choice([name(), f"{name()}.{name()}", f"{name()}{digits(2)}", f"{name()}.{digits(2)}"])
        host = rng.choice([f"{name()}", f"{name()}{digits(1)}.{name()}"])
        at, dot = rng.choice([("@", "."), ("@", "."), (" (at) ", "."), (" [at] ", " [dot] "), (" @ ", ".")])
        return user + at + host + dot + rng.choice(["com", "org", "net", "de", "fr"])

    def ip() -> str:
        return rng.choice([".", ".", "[.]", " . "]).join(str(rng.randint(0, 255)) for _ in range(4))

    def card() -> str:
        body = "4" + digits(14)
        number = next(body + d for d in "0123456789" if luhn(body + d))
        return rng.choice(["", " ", "-", ".", "/"]).join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        plain = rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}"])
        return rng.choice(["", "+1 ", "+44 ", "001 "]) + plain

    def other() -> str:
        hexes = "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([8, 18, 32, 40])))
        return rng.choice(
            [hexes, f'token = "{hexes}"', f"password={hexes}", f"AKIA{name().upper()}{digits(3)}{name().upper()}", digits(rng.randint(1, 8)),
             f"version {digits(1)}.{digits(1)}.", f"20{digits(2)}-{digits(2)}-{digits(2)}", f"${digits(2)},{digits(3)}.00", f"{digits(2)}:{digits(2)}",
             f"@{name()}", f"no. {digits(5)}/{digits(2)}", digits(rng.randint(20, 30))]
        )

    made, windows = {"email": email, "ip": ip, "card": card, "phone": phone}, []
    for _ in range(count):
        passage = rng.choice(passages)
        at = rng.randrange(len(passage) - WINDOW + 1)
        text, spans = "", []
        for piece in (passage[at : at + rng.randint(0, 60)], passage[at + 60 : at + 60 + rng.randint(5, 40)]):
            kind = rng.choice([*KINDS, "", ""])
            value = made[kind]() if kind else other()
            text += piece + rng.choice([" ", " ", " (", "\n", ": "])
            if kind:
                spans.append((len(text), len(text) + len(value), kind))
            text += value + rng.choice([" ", " ", ". ", ", ", ") "])
        text = (text + passage)[:WINDOW].ljust(WINDOW)
        windows.append((text, [s for s in spans if s[1] <= WINDOW]) if all(s[1] <= WINDOW or s[0] >= WINDOW for s in spans) else (" " * WINDOW, []))
    return windows


def train_tagger(labelled: list[tuple[str, list[Span]]], passes: int = 4) -> Tagger:
    """Tag 0 is outside; each kind has a first and an inner tag."""
    tags = np.zeros((len(labelled), WINDOW), np.int64)
    for row, (_, spans) in zip(tags, labelled, strict=True):
        for start, end, kind in spans:
            first = 1 + 2 * KINDS.index(kind)
            row[start], row[start + 1 : end] = first, first + 1
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.train(np.stack([encode(text.ljust(WINDOW)[:WINDOW]) for text, _ in labelled]), tags, passes)
    return tagger


def _window_starts(text: str) -> list[int]:
    """Windows that hold a mark of personal data; every mark lies in two of them, except near the ends."""
    marks = {m.start() // STRIDE for m in _MARK.finditer(text)} if _MARK.search(text) else set()
    for mark in _BRACKETED_AT:
        at = text.find(mark)
        while at >= 0:
            marks.add(at // STRIDE)
            at = text.find(mark, at + 1)
    return sorted({max(0, k + d) * STRIDE for k in marks for d in (-1, 0)})


def _reconcile(spans: list[tuple[int, int, str, float]]) -> list[Span]:
    """The set of spans without overlap that has the highest total score (weighted interval scheduling)."""
    spans = sorted({s[:3]: s for s in sorted(spans, key=lambda s: s[3])}.values(), key=lambda s: s[1])
    ends = [s[1] for s in spans]
    best: list[tuple[float, int, int]] = [(0.0, -1, 0)]
    for k, (start, _, _, score) in enumerate(spans):
        before = int(np.searchsorted(ends[:k], start, side="right")) if k else 0
        with_it = best[before][0] + score
        best.append((with_it, k, before) if with_it > best[-1][0] else (best[-1][0], -1, k))
    chosen, at = [], len(spans)
    while at > 0:
        _, k, at = best[at]
        if k >= 0:
            chosen.append(spans[k][:3])
    return in_order(chosen)


def _joined(parts: list[tuple[int, int, str, float, bool, bool]]) -> list[tuple[int, int, str, float]]:
    """Whole spans. The last two fields of a part say whether a window's edge cut its start and its end.

    A span longer than the overlap of windows is cut in each of them; its parts overlap and are joined.
    """
    whole = [part[:4] for part in parts if not part[4] and not part[5]]
    later = sorted(part for part in parts if part[4])
    for start, end, kind, score, cut_start, cut_end in parts:
        if cut_start or not cut_end:
            continue
        for low, high, other, more, _, open_end in later:
            if other == kind and start < low <= end < high:
                score, end = score + more * (high - end) / (high - low), high
                if not open_end:
                    whole.append((start, end, kind, score))
                    break
    return whole


def tagged_spans(tagger: Tagger, texts: list[str], batch: int = 2048) -> list[list[Span]]:
    """What the tagger finds in each text, reconciled over its windows."""
    windows = [(k, start) for k, text in enumerate(texts) for start in _window_starts(text)]
    found: list[list[tuple[int, int, str, float, bool, bool]]] = [[] for _ in texts]
    for at in range(0, len(windows), batch):
        some = windows[at : at + batch]
        paths, scores = tagger.decode(np.stack([encode(texts[k][s : s + WINDOW].ljust(WINDOW)) for k, s in some]).T)
        for column in np.flatnonzero(paths.any(axis=0)):
            (k, offset), path = some[column], paths[:, column]
            for first in np.flatnonzero(path % 2 == 1):
                last = first + 1
                while last < WINDOW and path[last] == path[first] + 1:
                    last += 1
                if offset + last <= len(texts[k]):
                    cut = first == 0 and offset > 0, last == WINDOW and offset + WINDOW < len(texts[k])
                    inside = scores[first:last, column]
                    score = float((inside[np.arange(last - first), path[first:last]] - inside[:, 0]).sum())
                    found[k].append((offset + int(first), offset + int(last), KINDS[(path[first] - 1) // 2], max(score, 1e-6), *map(bool, cut)))
    return [_reconcile(spans) if (spans := _joined(parts)) else [] for parts in found]


def find(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those with what the tagger adds.

    The tagger's spans must pass the same checks of digits, and never replace or overlap a pattern's.
    """
    results = []
    for text, tagged in zip(texts, tagged_spans(tagger, texts), strict=True):
        base = pattern_spans(text)
        added = [s for s in tagged if _valid(s[2], text[s[0] : s[1]]) and all(s[1] <= b[0] or b[1] <= s[0] for b in base)]
        results.append((base, in_order(base + added)))
    return results


_SPANS = "array<struct<start: int, end: int, kind: string>>"


def find_personal_data(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found`` with the spans ``base`` (patterns) and ``spans`` (all).

    Spans count code points; ends are exclusive. Null texts are empty.
    """
    return annotate(docs, text_col, f"base {_SPANS}, spans {_SPANS}", lambda: lambda texts: find(tagger, texts))
