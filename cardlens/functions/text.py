"""Text clean-up expressions."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Every code point from U+0000 to U+0020: the characters a JVM String.trim() strips.
# Spark's own trim() only removes spaces, so the set is passed explicitly.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def trim_control(col: Column) -> Column:
    """Strip leading and trailing control and space characters (U+0000 to U+0020).

    Inner text, case and Unicode form are kept; no-break spaces stay. A
    whitespace-only value becomes the empty string and null stays null.
    """
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode normalization form NFC. Spark has no built-in for it, so this is
    an Arrow-batched pandas UDF; callers apply it to distinct values only."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def name_key(col: Column) -> Column:
    """Key that merges names differing only in letter case or Unicode composition."""
    return F.lower(nfc(col))
