"""Toxic documents by gradient-boosted trees over a few dense features.

The lexicon is learned from labelled documents: words, and beginnings of words, that
stand in toxic documents far more often than in others. The features are densities
and counts of lexicon words, how near they are to a second person, capitals,
punctuation and disguised spellings; isotonic calibration turns the trees' log odds
into a probability.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.texts import annotate, each, sample_rows, settled
from cardlens.llm.trees import boosting_score, isotonic, train_boosting

#: Second-person words of the corpus languages.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta vous votre usted tú ti eres".split())
STEM_LENGTHS = (4, 5, 6, 7, 8)
NEAR = 4
_EDGES = ".,;:!?\"'()[]{}*_-|&$%#<>/\\"
# Marks and digits that stand for letters inside a word, and the letters they stand for.
# Each run is read once, however long it is.
_DISGUISE = re.compile(r"(?<![*@$!0134])[*@$!0134]++(?=[^\W\d_])")
_PLAIN = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "@": "a", "$": "s", "!": "i"})

FEATURES = ("lexicon share", "lexicon words", "different lexicon words", "strongest word", "near second person", "capitals", "punctuation", "loud marks", "disguised", "log words")


def units(word: str) -> list[str]:
    """A word and its beginnings, as the lexicon may hold them."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


def learn_lexicon(toxic: Counter, clean: Counter, toxic_docs: int, clean_docs: int, least_docs: int = 5, least_odds: float = 1.5) -> dict[str, float]:
    """Log ratio of document shares for units (see :func:`units`) that mark toxic documents.

    ``toxic`` and ``clean`` count documents per unit. Units that more clean than toxic
    documents have are left out.
    """
    lexicon = {}
    for unit, docs in toxic.items():
        odds = float(np.log((docs + 0.5) / (toxic_docs + 1)) - np.log((clean[unit] + 0.5) / (clean_docs + 1)))
        if docs >= least_docs and odds >= least_odds and clean[unit] <= docs:
            lexicon[unit] = odds
    return lexicon


class Features:
    """Dense features of a text; remembers the lexicon weight of up to ``remembered`` words."""

    def __init__(self, lexicon: dict[str, float], remembered: int = 200_000):
        self.lexicon, self.remembered = lexicon, remembered
        self.weights: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        """Of a lower-case word with the marks around it."""
        bare = word.strip(_EDGES)
        weight = max(self.lexicon.get(u, 0.0) for u in units(bare))
        if len(self.weights) >= self.remembered:
            self.weights.clear()
        self.weights[word] = weight
        return weight

    def of(self, text: str) -> list[float]:
        """In the order of ``FEATURES``; an empty text has only zeros."""
        words, known = text.lower().split(), self.weights.get
        weights = [w if (w := known(word)) is not None else self._weight(word) for word in words]
        hits = [k for k, w in enumerate(weights) if w] if any(weights) else []
        disguised = [m for m in _DISGUISE.finditer(text) if text[m.start() - 1 : m.start()].isalpha()]
        plain = [self._weight(_word_around(text, m.start()).lower().translate(_PLAIN)) for m in disguised]
        near = sum(any(w.strip(_EDGES) in SECOND_PERSON for w in words[max(0, k - NEAR) : k + NEAR + 1]) for k in hits)
        count, size = max(1, len(words)), max(1, len(text))
        bytes_seen = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
        return [
            len(hits) / count,
            float(len(hits)),
            float(len({words[k].strip(_EDGES) for k in hits})),
            max([0.0, *(weights[k] for k in hits), *plain]),
            near / count,
            bytes_seen[65:91].sum() / size,
            bytes_seen[_SENTENCE_MARKS].sum() / size,
            bytes_seen[_LOUD_MARKS].sum() / size,
            len(disguised) / count,
            float(np.log1p(len(words))),
        ]


def _word_around(text: str, at: int) -> str:
    """The run without white space that holds the place, 40 characters to each side at most."""
    return text[max(0, at - 40) : at].rpartition(" ")[2] + text[at : at + 40].partition(" ")[0]


_SENTENCE_MARKS = [ord(c) for c in ".,;:-"]
_LOUD_MARKS = [ord(c) for c in "!?"]


@dataclass
class Classifier:
    """A lexicon, boosted trees and the calibration of their log odds."""

    lexicon: dict[str, float]
    trees: tuple[float, list[np.ndarray]]
    calibration: tuple[np.ndarray, np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of a toxic document, 0 to 1, for each row of features."""
        return np.interp(boosting_score(self.trees, features), *self.calibration)


def fit(lexicon: dict[str, float], features: np.ndarray, labels: np.ndarray) -> Classifier:
    """Trees are fitted to three quarters of the rows, the calibration to the rest.

    With labels of one kind only, every document gets that label.
    """
    rest = np.arange(len(labels)) % 4 == 3
    trees = train_boosting(features[~rest], labels[~rest])
    if not trees[1] or len(set(labels[rest].tolist())) < 2:
        return Classifier(lexicon, trees, (np.array([-8.0, 8.0]), np.array([0.0, 1.0])))
    return Classifier(lexicon, trees, isotonic(boosting_score(trees, features[rest]), labels[rest]))


def _count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per unit and label, added up over a task."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"], strict=True):
            words = {w.strip(_EDGES) for w in text.lower().split()}
            counts[label].update({u for w in words for u in units(w)})
    found = list(counts[0].keys() | counts[1].keys())
    yield pd.DataFrame({"unit": found, "clean": [counts[0][u] for u in found], "toxic": [counts[1][u] for u in found]}, dtype=object)


def train(docs: DataFrame, labels: DataFrame, rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Classifier:
    """Learn from at most ``rows`` labelled documents, the same ones on every run.

    Rows with a null id, label or text teach nothing. Words are counted and features computed
    on the executors; the driver gets the lexicon and a row of features per labelled document.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = F.broadcast(sample_rows(known, "id", rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    own = settled(texts.join(chosen, "id"))
    sizes = {r["label"]: r["count"] for r in own.groupBy("label").count().collect()}
    counted = own.mapInPandas(_count_units, "unit string, clean bigint, toxic bigint").groupBy("unit").agg(F.sum("toxic"), F.sum("clean")).toDF("unit", "toxic", "clean")
    found = counted.where("toxic >= 5 and clean <= toxic").collect()
    toxic, clean = Counter({r["unit"]: r["toxic"] for r in found}), Counter({r["unit"]: r["clean"] for r in found})
    lexicon = learn_lexicon(toxic, clean, sizes.get(1, 0), sizes.get(0, 0))
    schema = ", ".join(f"f{k} double" for k in range(len(FEATURES)))
    measured = annotate(own, "text", schema, lambda: each(lambda text, f=Features(lexicon): tuple(f.of(text))))
    table = measured.select("row.id", "row.label", "found.*").toPandas().sort_values(["id", "label"])
    return fit(lexicon, table.iloc[:, 2:].to_numpy(float), table["label"].to_numpy(int))


def score(docs: DataFrame, classifier: Classifier, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found.score``, the probability of a toxic text.

    Null texts are scored as empty ones.
    """

    def start() -> Callable[[list[str]], list[tuple]]:
        features = Features(classifier.lexicon)
        return lambda texts: [(s,) for s in classifier.score(np.array([features.of(t) for t in texts]).reshape(-1, len(FEATURES))).tolist()]

    return annotate(docs, text_col, "score double", start)
