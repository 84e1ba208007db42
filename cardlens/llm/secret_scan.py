"""Secrets left in texts: candidates by shape, false positives removed by a random forest.

A candidate is an unbroken run of at least 16 characters that keys and tokens are made
of, or what is assigned to a credential's name, of 8 characters or more. The forest judges it by its length, how usual its character transitions are in
ordinary text, how much of it is made of ordinary word pieces, whether it is part of a
path or address, and the words and marks next to it. It is trained from labelled findings.
"""

import random
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.texts import annotate
from cardlens.llm.trees import forest_score, train_forest

CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{16,}+")
#: What is assigned: ASCII marks, letters and digits, quoted or not. The name before it must end in one of a credential.
ASSIGNED = re.compile(r"""[:=](?=\s{0,3}["']?([!#-&(-;=?-~]{8,128}))""")
CREDENTIAL_NAME = re.compile(r"""(?i)(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?)["']?\s{0,3}\Z""")
#: Words that name a credential where one is assigned.
CREDENTIAL_WORDS = re.compile(r"(?i)pass|pwd|secret|token|key|auth|credential|bearer|signature")
_WORD = re.compile(r"[A-Za-z]+")
AROUND = 24
PIECE = 4

Finding = tuple[str, str, str, int]  # text before, candidate, text after, 1 for a secret


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate; the name and equals sign of an assignment are left out."""
    values = (m for m in ASSIGNED.finditer(text) if CREDENTIAL_NAME.search(text, max(0, m.start() - 16), m.start()))
    assigned: list[tuple[int, int]] = []
    for m in values:
        start, end = m.start(1), m.start(1) + len(m.group(1).rstrip(".,;:)"))
        if end - start >= 8 and (not assigned or start >= assigned[-1][1]):
            assigned.append((start, end))
    found, after = [], 0
    for m in CANDIDATE.finditer(text):
        start, end, value = m.start(), m.end(), m.group()
        named = value.find("=")
        if 0 < named < 20 and len(value.rstrip("=")) > named + 8:
            start += named + 1
        while after < len(assigned) and assigned[after][1] <= start:
            after += 1
        if end - start >= 8 and (after == len(assigned) or end <= assigned[after][0]):
            found.append((start, end))
    return sorted(found + assigned)


@dataclass
class Scanner:
    """``transitions``: log probability of a lower-case character after another; ``pieces``: usual pieces of words."""

    transitions: np.ndarray
    pieces: frozenset[str]
    forest: list[np.ndarray]

    def scores(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """Likelihood, 0 to 1, that each candidate (with the text before and after it) is a secret."""
        if not findings:
            return np.empty(0)
        return forest_score(self.forest, np.array([self.features(*f) for f in findings]))

    def features(self, before: str, value: str, after: str) -> list[float]:
        codes, low = np.frombuffer(value.encode("ascii"), np.uint8), value.lower()
        small = np.frombuffer(low.encode("ascii"), np.uint8)
        usual = self.transitions[small[:-1], small[1:]]
        covered = np.mean([low[i : i + PIECE] in self.pieces for i in range(max(1, len(low) - PIECE + 1))])
        digit, upper = (codes >= 48) & (codes < 58), (codes >= 65) & (codes < 91)
        kind = digit + 2 * upper
        words = _WORD.findall(before)
        return [
            len(value),
            float(usual.mean()) if len(usual) else 0.0,
            float(covered),
            float(digit.mean()),
            float(upper.mean()),
            float((kind[1:] != kind[:-1]).mean()) if len(kind) > 1 else 0.0,
            len(set(value)) / min(len(value), 64),
            value.count("/") + value.count("-") + (before[-1:] in tuple("/.?&#")) + (after[:1] in tuple("/.")),
            float(bool(words and CREDENTIAL_WORDS.search(words[-1]))),
            float(bool(CREDENTIAL_WORDS.search(before))),
            float(before.rstrip(" \"'")[-1:] in tuple("=:")),
            float(before[-1:] in tuple("\"'")),
        ]


def language_statistics(passages: Iterable[str], pieces: int = 20_000) -> tuple[np.ndarray, frozenset[str]]:
    """Character transitions and the usual word pieces of ordinary text; tokens with digits are left out."""
    counts, found = np.ones((128, 128)), Counter()
    for passage in passages:
        words = [w.lower() for w in passage.split() if w.isascii() and w.isalpha()]
        codes = np.frombuffer(" ".join(words).encode("ascii"), np.uint8)
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
        found.update(w[i : i + PIECE] for w in words for i in range(len(w) - PIECE + 1))
    return np.log(counts / counts.sum(axis=1, keepdims=True)), frozenset(p for p, _ in found.most_common(pieces))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often the texts use each word of ASCII letters; tokens with other characters are left out."""
    words = docs.select(F.explode(F.split(text_col, r"\s+")).alias("word"))
    return words.where(F.col("word").rlike(r"\A[A-Za-z]+\z")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_parts(words: DataFrame) -> dict[str, int]:
    """How often each run of ``PIECE`` characters occurs in all words of :func:`word_counts`, in lower case.

    A word has spaces before it, one less than a part is long, and one after it. There are at most
    as many parts as the alphabet allows, however many words there are.
    """
    padded = F.concat(F.lit(" " * (PIECE - 1)), F.lower("word"), F.lit(" "))
    # The look-ahead finds overlapping parts in one pass over a word of any length.
    found = words.select(F.explode(F.regexp_extract_all(padded, F.lit(f"(?=(.{{{PIECE}}}))"), F.lit(1))).alias("part"), "n")
    return {r["part"]: r["n"] for r in found.groupBy("part").agg(F.sum("n").alias("n")).collect()}


def statistics_of_parts(parts: dict[str, int], pieces: int = 20_000) -> tuple[np.ndarray, frozenset[str]]:
    """What :func:`language_statistics` says of a text, from the :func:`word_parts` of its words."""
    counts = np.ones((128, 128))
    for part, n in parts.items():  # every pair of neighbours ends one part
        counts[ord(part[-2]), ord(part[-1])] += n
    usual = sorted((-n, part) for part, n in parts.items() if " " not in part)[:pieces]
    return np.log(counts / counts.sum(axis=1, keepdims=True)), frozenset(part for _, part in usual)


def statistics_of_words(words: DataFrame, pieces: int = 20_000) -> tuple[np.ndarray, frozenset[str]]:
    """What :func:`language_statistics` says of a text, from its :func:`word_counts`."""
    return statistics_of_parts(word_parts(words), pieces)


def invented_text(parts: dict[str, int], length: int = 50_000, seed: int = 3) -> str:
    """Made-up words whose letters follow each other as often as in all words that were counted."""
    following: dict[str, tuple[list[str], list[int]]] = {}
    for part, n in sorted(parts.items()):
        letters, totals = following.setdefault(part[:-1], ([], []))
        letters.append(part[-1])
        totals.append(n + (totals[-1] if totals else 0))
    rng, words = random.Random(seed), []
    for _ in range(length if parts else 0):
        word = " " * (PIECE - 1)
        while word[-1] != " " or len(word) < PIECE:
            letters, totals = following[word[1 - PIECE :]]
            word += rng.choices(letters, cum_weights=totals)[0]
        words.append(word.strip())
    return " ".join(words)


def made_up_findings(passages: list[str], count: int = 3000, seed: int = 9) -> list[Finding]:
    """Labelled findings: invented keys in the usual places, and what is mistaken for keys.

    The latter are long words of the passages, numbers, placeholders, addresses, file paths,
    version hashes and ids.
    """
    rng = random.Random(seed)
    of = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    low, up, num = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    words = [w for p in passages for w in p.split() if w.isalpha() and w.isascii()] or ["and", "so", "on"]
    findings: list[Finding] = []
    for _ in range(count):
        left, right = " ".join(rng.choices(words, k=3)), " ".join(rng.choices(words, k=2))
        if rng.random() < 0.15:
            short = [rng.choice(words)[:7] + of(num, 3) + of(low, 3), rng.choice(words)[:8].capitalize() + of(num, 4) + rng.choice("!#&$"), of(low + up + num + "!@#$%&*", rng.randint(8, 15))]
            name, quote = rng.choice(["password=", "password: ", "Passwd = ", "secret=", "DB_PASSWORD=", "pwd: "]), rng.choice(["", "", '"', "'"])
            findings.append((f"{left} {name}{quote}", rng.choice(short).ljust(8, rng.choice(num)), f"{quote} {right}", 1))
            continue
        if rng.random() < 0.5:
            value = rng.choice([
                of("0123456789abcdef", rng.choice([16, 18, 20, 32, 40, 64])), "AKIA" + of(up + "234567", 16), of(low + up + num, rng.randint(16, 44)),
                of(low + up + num + "+/", 40) + rng.choice(["", "=", "=="]), "sk_live_" + of(low + up + num, 24), "ghp_" + of(low + up + num, 36),
            ])
            name = rng.choice(["password=", 'token = "', "api_key: ", "secret='", "Authorization: Bearer ", "auth_token=", "key="])
            bare = value.startswith(("AKIA", "sk_live_", "ghp_")) and rng.random() < 0.7
            findings.append((f"{left} " if bare else f"{left} {name}", value, f" {right}" if bare or name[-1] not in "\"'" else f"{name[-1]} {right}", 1))
            continue
        long_word = "".join(rng.choices(words, k=rng.randint(3, 8)))
        while len(long_word) < 16:
            long_word += rng.choice(words)
        before, value = rng.choice([
            (" ", long_word), (" ", long_word), (" ", long_word.capitalize()), (" ", long_word.upper()), (" ", of(num, rng.randint(16, 24))),
            (" commit ", of("0123456789abcdef", 40)), (" sha256:", of("0123456789abcdef", 64)), (" https://example.com/", of(low + num, 20)),
            (" id ", "-".join(of("0123456789abcdef", n) for n in (8, 4, 4, 4, 12))), (" password=", rng.choice(["your-password-here", "xxxxxxxxxxxxxxxxxx", "changeme-changeme"])),
            (" token: ", "<insert-your-token-here>"[1:-1]), *[(f" {name}", long_word[:length]) for name, length in ((rng.choice(["password: ", "key: ", "secret=", "token = "]), rng.randint(8, 14)),) * 3], (" /usr/lib/", "/".join(rng.choices(words, k=5)) + "/config"), (" ", "-" * 30), (" ", "=" * 30), (" key ", long_word),
        ])
        findings.append((left + before, value, f" {right}", 0))
    return findings


def train_scanner(passages: list[str], findings: list[Finding]) -> Scanner:
    """Fit to labelled findings, with ``passages`` as ordinary text."""
    return fit_scanner(language_statistics(passages), findings)


def fit_scanner(statistics: tuple[np.ndarray, frozenset[str]], findings: list[Finding]) -> Scanner:
    """Fit to labelled findings, with the transitions and pieces of ordinary text."""
    scanner = Scanner(*statistics, [])
    features = np.array([scanner.features(b, v, a) for b, v, a, _ in findings])
    scanner.forest = train_forest(features, np.array([label for *_, label in findings]))
    return scanner


def scan(scanner: Scanner, texts: list[str], threshold: float = 0.5) -> list[list[tuple[int, int, float]]]:
    """Start, end and score of the secrets in each text."""
    places = [(k, s, e) for k, text in enumerate(texts) for s, e in candidates(text)]
    scores = scanner.scores([(texts[k][max(0, s - AROUND) : s], texts[k][s:e], texts[k][e : e + AROUND]) for k, s, e in places])
    found: list[list[tuple[int, int, float]]] = [[] for _ in texts]
    for (k, start, end), score in zip(places, scores, strict=True):
        if score >= threshold:
            found[k].append((start, end, float(score)))
    return found


def redact(text: str, spans: list[tuple[int, int, float]], mark: str = "[secret]") -> str:
    """The text with each span replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        parts += [text[at:start], mark]
        at = end
    return "".join(parts) + text[at:]


def find_secrets(docs: DataFrame, scanner: Scanner, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found`` with the ``secrets`` and the ``clean`` text, null without secrets.

    Null texts hold no secrets.
    """

    def one_batch(texts: list[str]) -> list[tuple]:
        found = scan(scanner, texts)
        return [(spans, redact(text, spans) if spans else None) for text, spans in zip(texts, found, strict=True)]

    return annotate(docs, text_col, "secrets array<struct<start: int, end: int, score: double>>, clean string", lambda: one_batch)
