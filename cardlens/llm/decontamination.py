"""Find passages of benchmark items in documents, also when a few characters were changed.

Items are cut into overlapping segments that start no further apart than a segment's edit
budget. A quote of ``SEGMENT - STEP`` letters therefore lacks no more of some segment than that
budget, wherever in the item it starts. By the q-gram lemma a place in a document that
is within ``k`` edits of a segment of ``m`` characters shares at least ``m + 1 - q (k + 1)``
q-grams with it, and they lie in a band of diagonals no wider than ``k``. Shared q-grams
are counted, first in stretches of the document over all items together, then per item
in overlapping diagonal bands, then per segment in the bands that reach the bound; segments
that reach it too are verified by a banded alignment.

Items under ``LEAST_CHARS`` letters are too short for edits to mean anything. They are found
where they stand whole and unchanged between the edges of words.

Texts are compared by their letters and digits in lower case, so spacing and punctuation don't hide a passage.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.texts import annotate, each, settled

Q = 8
SEGMENT, STEP = 80, 5
#: One edit per so many characters of a segment is allowed.
CHARS_PER_EDIT = 16
#: Shorter items are found only whole and unchanged.
LEAST_CHARS = 32
TABLE_BITS = 22

# Each code point as its lower-case form, or 0 if it is no letter or digit; beyond the plane of common scripts all count.
_FOLD = np.array([ord(c.lower()[0]) if (c := chr(p)).isalnum() else 0 for p in range(0x3000)], np.uint32)


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Letters and digits in lower case as code points, and where each stands in the text."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    folded = np.where(points < len(_FOLD), _FOLD[np.minimum(points, len(_FOLD) - 1)], points)
    places = np.flatnonzero(folded)
    return folded[places], places


def grams(folded: np.ndarray) -> np.ndarray:
    """A key for the q-gram at each place: the low bytes of its code points side by side."""
    if len(folded) < Q:
        return np.empty(0, np.uint64)
    keys = (folded & np.uint32(255)).astype(np.uint64)
    for width in (1, 2, 4):
        keys = keys[:-width] | keys[width:] << np.uint64(8 * width)
    return keys


def _heads(folded: np.ndarray) -> np.ndarray:
    """The q-gram key at every place, also at the last ones, where the text ends before the q-gram does."""
    return grams(np.append(folded, np.zeros(Q - 1, folded.dtype)))


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass(frozen=True)
class Match:
    """A segment found in a document: the item, where it begins and ends, and the edits between them."""

    item: int
    start: int
    end: int
    edits: int


def edits_within(segment: np.ndarray, stretch: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Least edits between the segment and any part of the stretch, with the part's start and end; None above ``most``.

    The alignment is banded: the part may begin anywhere in the first ``len(stretch) - len(segment)``
    places or so, and only diagonals that ``most`` edits can reach from there are computed.
    """
    m, n = len(segment), len(stretch)
    if n < m - most:
        return None
    wide, big = max(0, n - m) + most, most + 1
    costs, starts = [0] * (n + 1), list(range(n + 1))
    for i in range(1, m + 1):
        letter, low, high = segment[i - 1], max(1, i - most), min(n, i + wide)
        above, above_start = costs[low - 1], starts[low - 1]
        costs[low - 1], starts[low - 1] = (i, 0) if low == 1 else (big, 0)
        for j in range(low, high + 1):
            best, start = above + (letter != stretch[j - 1]), above_start
            above, above_start = costs[j], starts[j]
            if above + 1 < best and j < i + wide:
                best, start = above + 1, above_start
            if costs[j - 1] + 1 < best:
                best, start = costs[j - 1] + 1, starts[j - 1]
            costs[j], starts[j] = best, start
    end = min(range(n + 1), key=lambda j: (costs[j] if abs(j - m) <= wide else big, j))
    return (costs[end], starts[end], end) if costs[end] <= most else None


def _verbatim(segment: np.ndarray, stretch: np.ndarray) -> tuple[int, int, int] | None:
    """What ``edits_within`` says of a stretch that holds the segment unchanged; None for others."""
    at, odd = divmod(stretch.tobytes().find(segment.tobytes()), segment.itemsize)
    return None if at < 0 or odd else (0, at, at + len(segment))


class Index:
    """Benchmark items by q-gram, and their segments. ``items`` are pairs of a number and a text.

    Items with fewer than ``least_chars`` letters and digits are left out.
    """

    def __init__(self, items: Iterable[tuple[int, str]], least_chars: int = 1):
        self.item: list[int] = []
        self.segments: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []  # of each item's segments
        self.short: dict[int, dict[bytes, list[int]]] = {}  # by length, then text
        first, keys, owners, places = [], [], [], []
        for number, text in items:
            folded, _ = fold(text or "")
            if len(folded) < max(1, least_chars):
                continue
            if len(folded) < LEAST_CHARS:
                self.short.setdefault(len(folded), {}).setdefault(folded.tobytes(), []).append(number)
                continue
            last = max(0, len(folded) - SEGMENT)
            starts = [*range(0, last, STEP), last]
            own = grams(folded)
            keys.append(own)
            owners.append(np.full(len(own), len(self.starts)))
            places.append(np.arange(len(own)))
            first.append(len(self.segments))
            self.starts.append(np.array(starts))
            self.item += [number] * len(starts)
            self.segments += [folded[start : start + SEGMENT] for start in starts]
        size = np.array([len(s) for s in self.segments], np.int64)
        self.first = np.array(first, np.int64)
        self.most = size // CHARS_PER_EDIT
        self.bound = size + 1 - Q * (self.most + 1)
        every = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.keys = every[order]
        self.owners, self.places = (np.concatenate(x)[order] if keys else np.empty(0, np.int64) for x in (owners, places))
        self.present = np.zeros(1 << TABLE_BITS, bool)
        self.present[_slot(self.keys)] = True
        self.least = int(self.bound.min()) if keys else 0
        self.reach = int((size + self.most).max()) if keys else 0
        self.longest = max(map(len, keys), default=0)

    def _stretches(self, keys: np.ndarray) -> np.ndarray:
        """Places of the document's q-grams that any item has, in stretches with enough of them."""
        hits = np.concatenate([[0], np.cumsum(self.present[_slot(keys)])])
        reach = min(self.reach, len(keys))
        full = hits[reach:] - hits[:-reach] >= self.least
        if not full.any():
            return np.empty(0, np.int64)
        edge = np.zeros(len(keys) + 1, np.int64)
        begins = np.flatnonzero(full)
        np.add.at(edge, begins, 1)
        np.add.at(edge, begins + reach, -1)
        return np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (hits[1:] > hits[:-1]))

    def matches(self, text: str) -> list[Match]:
        """Every item segment within its edit budget somewhere in the text, and every short item, in order of place."""
        folded, origin = fold(text)
        return sorted(self._near(folded, origin) + self._whole(folded, origin), key=lambda m: (m.start, m.end, m.item or 0))

    def _whole(self, folded: np.ndarray, origin: np.ndarray) -> list[Match]:
        """Short items between the edges of words."""
        if not self.short or not len(folded):
            return []
        found = []
        edge = np.concatenate([[True], np.diff(origin) > 1, [True]])
        heads = _heads(folded)
        for length, items in self.short.items():
            cut = np.uint64(8 * max(0, Q - length))
            own = np.array([_heads(np.frombuffer(item, folded.dtype))[0] for item in items]) << cut
            begins = np.flatnonzero(edge[:-length] & edge[length:])
            for begin in begins[np.isin(heads[begins] << cut, own)].tolist():
                for number in items.get(folded[begin : begin + length].tobytes(), []):
                    found.append(Match(number, int(origin[begin]), int(origin[begin + length - 1]) + 1, 0))
        return found

    def _near(self, folded: np.ndarray, origin: np.ndarray) -> list[Match]:
        """Segments within their edit budget."""
        if not len(self.keys):
            return []
        keys = grams(folded)
        if len(keys) < self.least or not len(at := self._stretches(keys)):
            return []
        first, last = np.searchsorted(self.keys, keys[at], "left"), np.searchsorted(self.keys, keys[at], "right")
        counts = last - first
        rows = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        owner, place = self.owners[rows], self.places[rows]
        diagonal = np.repeat(at, counts) - place + self.longest
        found: dict[tuple[int, int, int], Match] = {}
        width, bands = self.most[self.first[owner]] + 1, len(folded) + 2 * self.longest
        # Bands are twice as wide as the budget and overlap by half, so any true match lies whole in one of them.
        for shift in (0, 1):
            band = (diagonal // width + shift) // 2
            code = np.unique((owner * bands + band) * self.longest + place)  # a repeated q-gram counts once per place in the item
            groups, begins, shared = np.unique(code // self.longest, return_index=True, return_counts=True)
            enough = shared >= self.bound[self.first[groups // bands]]
            for group, begin, count in zip(groups[enough].tolist(), begins[enough].tolist(), shared[enough].tolist(), strict=True):
                number, band_number = divmod(group, bands)
                for edits, a, b, item in self._in_band(folded, number, code[begin : begin + count] % self.longest, 2 * band_number - shift):
                    start, end = int(origin[a]), int(origin[b - 1]) + 1
                    if (item, start, end) not in found or edits < found[item, start, end].edits:
                        found[item, start, end] = Match(item, start, end, edits)
        return list(found.values())

    def _in_band(self, folded: np.ndarray, number: int, shared: np.ndarray, corner: int) -> Iterator[tuple[int, int, int, int]]:
        """Edits, start, end and item of the segments of one item that are found in a diagonal band.

        ``shared`` has the places in the item of the q-grams that the band shares with it, in order.
        """
        first, starts = int(self.first[number]), self.starts[number]
        k, size = int(self.most[first]), len(self.segments[first])
        inside = np.searchsorted(shared, starts + size - Q + 1) - np.searchsorted(shared, starts)
        for n in np.flatnonzero(inside >= self.bound[first]).tolist():
            segment, low = self.segments[first + n], corner * (k + 1) - self.longest + int(starts[n])
            start = max(0, low - k)
            stretch = folded[start : low + 2 * (k + 1) + size + k]
            if aligned := _verbatim(segment, stretch) or edits_within(segment.tolist(), stretch.tolist(), k):
                edits, a, b = aligned
                yield edits, start + a, start + b, self.item[first + n]


def passages(matches: list[Match]) -> Iterator[Match]:
    """Matches of one item that overlap or touch, joined; ``edits`` is the most of any of them."""
    open_: dict[int, Match] = {}
    for m in matches:
        last = open_.get(m.item)
        if last and m.start <= last.end + Q:
            open_[m.item] = Match(m.item, last.start, max(last.end, m.end), max(last.edits, m.edits))
        else:
            if last:
                yield last
            open_[m.item] = m
    yield from open_.values()


FOUND = "passages array<struct<item_id: bigint, start: int, end: int, edits: int>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", slice_chars: int = 4_000_000, least_chars: int = 1) -> list[DataFrame]:
    """``row`` (all columns of ``docs``) and ``found.passages``, the benchmark passages in each text.

    ``benchmark`` has item_id and text. Every task needs an index of the items, so a large benchmark is
    cut into slices of about ``slice_chars`` characters, with one result over all documents for each slice.
    Null texts hold no passages; items under ``least_chars`` letters and digits are not looked for.
    """
    return [_find_items(docs, items, text_col, least_chars) for items in _slices(benchmark, slice_chars)]


def without_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", slice_chars: int = 4_000_000, least_chars: int = 1) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, each judged by its own text.

    Each slice of a large benchmark is sought in the rows that the slices before it left.
    """
    for number, items in enumerate(_slices(benchmark, slice_chars)):
        left = settled(docs) if number else docs
        docs = _find_items(left, items, text_col, least_chars).where("size(found.passages) = 0").select("row.*")
    return docs


def _slices(benchmark: DataFrame, slice_chars: int) -> Iterator[list[tuple]]:
    """The benchmark's items and texts in slices, each fetched when its turn comes."""
    items = benchmark.select("item_id", "text").where("text is not null")
    slices = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // slice_chars))
    for part in range(slices):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).collect()]


def _find_items(docs: DataFrame, items: list[tuple], text_col: str, least_chars: int) -> DataFrame:
    def start() -> Callable[[list[str]], list[tuple]]:
        index = Index(items, least_chars)
        return each(lambda text: ([(m.item, m.start, m.end, m.edits) for m in passages(index.matches(text))],))

    return annotate(docs, text_col, FOUND, start)
