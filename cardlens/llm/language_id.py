"""Language identification by compression.

For each language a Zstandard dictionary of raw sample text is kept. A text is
compressed in lower case with every dictionary, and the language whose dictionary makes it smallest
is its language; if another comes close, the decision is marked as unsure.
"""

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.texts import annotate, each

#: A text is compressed in blocks of this many bytes, each with a fresh dictionary, so that
#: a long text cannot become its own dictionary.
BLOCK = 2048
UNKNOWN = "und"


def build_samples(texts: dict[str, list[str]], size: int = 96 * 1024) -> dict[str, bytes]:
    """Raw dictionary content per language: an equal piece of each text, ``size`` bytes in all at most."""
    samples = {}
    for language, own in texts.items():
        share = max(64, size // max(1, len(own)))
        joined = b"\n".join(t.lower().encode("utf-8", "replace")[:share] for t in own)[:size]
        if len(joined) >= 8:
            samples[language] = joined
    return samples


class Identifier:
    """Compressors for the sample text of each language; ``least_margin`` is the share of size that must separate the best two."""

    def __init__(self, samples: dict[str, bytes], least_margin: float = 0.01, level: int = 6):
        self.least_margin, self.languages = least_margin, sorted(samples)
        self.compressors = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(samples[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False, write_checksum=False))

    def sizes(self, text: str) -> list[int]:
        """Compressed bytes of the whole text under each language's dictionary."""
        data = text.lower().encode("utf-8", "replace")
        blocks = [data[at : at + BLOCK] for at in range(0, len(data), BLOCK)]
        return [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Language, score (0 to 1: how much smaller than the runner-up) and whether the margin is wide enough.

        A text without letters, or without any language to compare with, is ``und`` with score 0.
        """
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        sizes = self.sizes(text)
        order = sorted(range(len(sizes)), key=lambda k: (sizes[k], k))
        if len(order) == 1:
            return self.languages[0], 1.0, True
        margin = 1 - sizes[order[0]] / sizes[order[1]]
        return self.languages[order[0]], min(1.0, margin * 10), margin >= self.least_margin


def learn(docs: DataFrame, rows: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Sample text per language from at most ``rows`` documents of each, the same ones on every run.

    Rows without a text or language teach nothing.
    """
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    pieces = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.substring(text_col, 1, 2000).alias("text"))
    # Only about as many rows as are wanted leave the tasks: those of the smallest hashes.
    wanted = known.groupBy(F.col(lang_col).alias("lang")).agg((1.5 * rows / F.count(F.lit(1))).alias("share"))
    # There is one share per language, and the driver holds samples of all languages anyway.
    pieces = pieces.join(F.broadcast(wanted), "lang").where(F.xxhash64("id").cast("double") <= -(2.0**63) + F.col("share") * 2.0**64)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "text")
    texts: dict[str, list[str]] = {}
    for row in pieces.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows).orderBy("lang", "place").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return build_samples(texts)


def identify(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text", least_margin: float = 0.01) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found`` with ``lang``, ``score`` and ``sure``.

    Null texts count as empty and are ``und``, as are texts without letters. Repeated rows each have a row.
    """
    start = lambda: each(Identifier(samples, least_margin).identify)
    return annotate(docs, text_col, "lang string, score double, sure boolean", start)
