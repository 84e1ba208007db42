"""Exact merge-type (BPE) SentencePiece encoding by backtracking, and decoding.

Merging pairs step by step always ends in the one sequence of pieces whose neighbours
are all compatible: merging the text of two neighbours again gives the same two pieces.
So the encoder takes the longest piece at each place (found for all places in one pass
of an Aho-Corasick automaton), checks it against the piece before, and falls back to
shorter pieces or an earlier place when it doesn't fit. A bitfield of places from which
no way leads to the end keeps the work linear.

White space is part of the pieces, only in front, so a text is encoded in chunks that
begin with white space; chunks repeat, and each task remembers a bounded number of them.
"""

import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from cardlens.llm.texts import annotate, each

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NORMAL, _BYTE, _USER_DEFINED = 1, 6, 4


class Vocabulary:
    """Pieces of a merge-type model with byte fallback and without normalization.

    ``model`` holds the bytes of the model file. Models of another type, or with rules
    that this encoder doesn't know, are refused.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        self.ids = {p.piece: k for k, p in enumerate(spec.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == _NORMAL}
        self.bytes = [k for _, k in sorted((int(p.piece[3:5], 16), k) for k, p in enumerate(spec.pieces) if p.type == _BYTE)]
        letters = {c for p in self.ids for c in p}
        if (
            spec.trainer_spec.model_type != 2
            or len(self.bytes) != 256
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix
            or any(p.type == _USER_DEFINED for p in spec.pieces)
            or any(SPACE in p.lstrip(SPACE) for p in self.ids)
            or not letters <= self.ids.keys()
        ):
            raise ValueError("only merge-type models with byte fallback, a leading space and no normalization are supported")
        self.surfaces = {k: p.encode("utf-8") for p, k in self.ids.items()} | {k: bytes([b]) for b, k in enumerate(self.bytes)}
        self.letters = frozenset(letters)
        # A piece that merging its own text doesn't give can never appear.
        reachable = [p for p in self.ids if self.merge(p) == [p]]
        self.automaton = ahocorasick.Automaton()
        for piece in reachable:
            if len(piece) > 1:
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        known = set(reachable)
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in known), None) for p in reachable}
        self.fitting: dict[tuple[str, str | None], str | None] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored pair, the leftmost first, until none is left."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fit(self, left: str, right: str | None) -> str | None:
        """``right``, or else its longest beginning, that can stand after ``left``; None if there is none."""
        first = (left, right)
        while right is not None and left and self.merge(left + right) != [left, right]:
            right = self.shorter[right]
        if len(self.fitting) >= 300_000:
            self.fitting.clear()
        self.fitting[first] = right
        return right

    def _known_run(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        longest = [*text, None]
        for end, (before, piece) in self.automaton.iter(text):
            longest[end - before] = piece  # ends rise, so the last one at a place is the longest
        chosen: list[str] = []
        fitting, fit, size = self.fitting.get, self.fit, len(text)
        failed, at, last, longer = 0, 0, "", longest[0]
        while at < size:
            piece = fitting((last, longer), "") if longer else None
            if piece == "":
                piece = fit(last, longer)
            if piece is None:
                failed |= 1 << at
                longer = self.shorter[last]
                at -= len(chosen.pop())
                last = chosen[-1] if chosen else ""
            elif failed and failed >> at + len(piece) & 1:
                longer = self.shorter[piece]
            else:
                chosen.append(piece)
                at += len(piece)
                last, longer = piece, longest[at]
        return chosen

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a text without inner white space; characters outside the vocabulary become their bytes."""
        if self.letters.issuperset(chunk):
            return [self.ids[p] for p in self._known_run(chunk)]
        ids, start = [], 0
        for at, letter in enumerate(chunk):
            if letter not in self.ids:
                if start < at:
                    ids += [self.ids[p] for p in self._known_run(chunk[start:at])]
                ids += [self.bytes[b] for b in letter.encode("utf-8")]
                start = at + 1
        if start < len(chunk):
            ids += [self.ids[p] for p in self._known_run(chunk[start:])]
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, with the leading space of a begun text left in."""
        return b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")


def chunks(text: str) -> list[str]:
    """The parts of a text that are encoded one by one; an empty text has none."""
    return _CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []


class Encoder:
    """Encodes whole texts and remembers up to ``remembered`` short chunks."""

    def __init__(self, vocabulary: Vocabulary, remembered: int = 300_000):
        self.vocabulary, self.remembered = vocabulary, remembered
        self.known: dict[str, str] = {}
        self.surfaces = {str(k): surface for k, surface in vocabulary.surfaces.items()}

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text, without begin or end ids."""
        ids = self.encode_to_text(text)
        return np.fromstring(ids, np.int32, sep=",") if ids else np.empty(0, np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` stand for."""
        return self.vocabulary.decode(ids)[1:]

    def _new(self, word: str) -> str:
        """Encode a chunk, given without its first space, that isn't remembered; remember it if it is short."""
        ids = ",".join(map(str, self.vocabulary.encode_chunk(SPACE + word)))
        if len(word) <= 48:
            if len(self.known) >= self.remembered:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode_to_text(self, text: str) -> str:
        """The ids of the text as decimal numbers joined by commas."""
        known = self.known.get
        if SPACE not in text and "  " not in text and text and text[0] != " " != text[-1]:
            parts = text.split(" ")  # every chunk is one space and a word
            return ",".join([known(word) or self._new(word) for word in parts])
        return ",".join([known(chunk[1:]) or self._new(chunk[1:]) for chunk in chunks(text)])

    def decode_from_text(self, ids: str) -> str:
        """The text that ids joined by commas stand for."""
        surface = b"".join(map(self.surfaces.__getitem__, ids.split(","))) if ids else b""
        return surface.decode("utf-8", "replace").replace(SPACE, " ")[1:]

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of ids, and the SHA-256 of the ids joined by commas and of the text decoded from them."""
        ids = self.encode_to_text(text)
        digest = lambda joined: hashlib.sha256(joined.encode("utf-8")).hexdigest()
        return ids.count(",") + 1 if ids else 0, digest(ids), digest(self.decode_from_text(ids))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """The encoder for a model file's bytes; a Python worker keeps it, with what it remembers, from task to task."""
    return Encoder(Vocabulary(model))


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found.ids``; a null or empty text has no ids."""
    return annotate(docs, text_col, "ids array<int>", lambda: each(lambda text: (encoder(model).encode(text),)))


def check_round_trip(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``row`` and ``found`` with the number of ids and digests of the ids and of the text decoded from them."""
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return annotate(docs, text_col, schema, lambda: each(lambda text: encoder(model).round_trip(text)))
