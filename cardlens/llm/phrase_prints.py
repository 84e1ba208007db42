"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as an LZ78 compressor would: each phrase is the shortest piece not seen
as a phrase before. Texts that would compress well together share phrases, so a minimum-hash
signature of the phrase set estimates that likeness without compressing any pair.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins of a signature; each keeps the smallest hash that fell into it, as one byte (0: none did).
BINS = 128
_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


class Phrases:
    """The phrases of a text so far, which can be continued in more than one way.

    Phrases are kept as a tree, since the beginning of a phrase is a phrase too: ``tree``
    leads from a phrase and the next byte of UTF-8 to the longer phrase. ``hashes`` has
    one hash for each phrase. A last piece that repeats a phrase adds none.
    """

    def __init__(self) -> None:
        self.tree: dict[int, int] = {}
        self.hashes = [1]
        self.node = 0

    def copy(self) -> "Phrases":
        other = Phrases()
        other.tree, other.hashes, other.node = self.tree.copy(), self.hashes.copy(), self.node
        return other

    def add(self, text: str) -> "Phrases":
        """Parse more text."""
        tree, hashes, node = self.tree, self.hashes, self.node
        find, append, size = tree.get, hashes.append, len(hashes) << 8
        for byte in text.encode("utf-8", "replace"):
            step = node + byte
            node = find(step, -1)
            if node < 0:
                tree[step] = size
                size += 256
                append((hashes[step >> 8] + byte + 1) * _FACTOR & _MASK)
                node = 0
        self.node = node
        return self

    def signature(self) -> np.ndarray:
        """One byte per bin for the set of phrases; equal texts have equal signatures, an empty text only zeros."""
        hashes = _mix(np.array(self.hashes[1:], np.uint64))
        least = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, (hashes >> np.uint64(57)).astype(np.int64), hashes & np.uint64((1 << 57) - 1))
        filled = least != np.iinfo(np.uint64).max
        return np.where(filled, least % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are equal."""
    used = (a > 0) | (b > 0)
    if not used.any():
        return 1.0
    same = float((a[used] == b[used]).mean())
    return max(0.0, (same - 1 / 255) / (1 - 1 / 255)) if same < 1 else 1.0


def with_next(docs: DataFrame, buckets: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lay out documents so that each one's successor by id follows it in the same partition.

    Ids are cut into ``buckets`` ranges of about equal size at ids that exist. The first
    document of a range is copied to the end of the range before (``copied``), the very
    first one to the end of the last. Only the cut ids pass through the driver.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cuts = docs.agg(F.min(id_col), F.percentile_approx(id_col, [k / buckets for k in range(1, buckets)] or [0.5], 10 * buckets)).first()
    firsts = sorted({c for c in (cuts[0], *(cuts[1] or ())) if c is not None}) if buckets > 1 else [c for c in cuts[:1] if c is not None]
    array = F.array(*[F.lit(c) for c in firsts]) if firsts else F.expr("cast(array() as array<bigint>)")
    bucket = F.size(F.filter(array, lambda c: c <= F.col("id"))) - 1
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("copied"))
    copy = F.struct(F.pmod(bucket - 1, F.lit(max(1, len(firsts)))).alias("bucket"), F.lit(True).alias("copied"))
    placed = rows.select("id", "text", F.explode(F.when(F.array_contains(array, F.col("id")), F.array(own, copy)).otherwise(F.array(own))).alias("at"))
    return placed.select("id", "text", "at.*").repartitionById(max(1, len(firsts)), F.col("bucket").cast("int")).sortWithinPartitions("copied", "id", "text")


OUT = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edited_text_likeness(docs: DataFrame, buckets: int, share: int = 4) -> DataFrame:
    """Compare every document with an edited copy of itself and with the next document by id.

    In the edited copy the last ``n_chars // share`` characters are replaced by as many from
    the beginning of the next document (all of it if it is shorter); the first document follows
    the last. Null texts are empty. Rows without an id have no place in the order and are left out;
    rows that repeat an id follow each other by text.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        names = [c.split()[0] for c in OUT.split(", ")]
        for batch in batches:
            found = []
            for doc_id, text, copied in zip(batch["id"], batch["text"], batch["copied"], strict=True):
                cut = len(text) - len(text) // share
                kept = Phrases().add(text[:cut])
                own = kept.copy().add(text[cut:]).signature()
                if before is not None:
                    last_id, last, last_cut, last_kept, last_own = before
                    new = text[: len(last) - last_cut]
                    digest = sha256((last[:last_cut] + new).encode("utf-8", "replace")).hexdigest()
                    edited = last_kept.add(new).signature()
                    prints = last_own.tobytes().hex(), edited.tobytes().hex()
                    found.append((last_id, len(last), digest, *prints, likeness(last_own, edited), likeness(last_own, own)))
                if copied:
                    break
                before = doc_id, text, cut, kept, own
            yield pd.DataFrame(found, columns=names, dtype=object)
            if len(batch) and copied:
                return

    return with_next(docs, buckets).select("id", "text", "copied").mapInPandas(compare, OUT)
