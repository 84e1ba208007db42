"""Running a Python text function over every row of a table, in Arrow batches."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.plans.workspace import new_work_dir


def annotate(frame: DataFrame, text: str, schema: str, start: Callable[[], Callable[[list[str]], list[tuple]]]) -> DataFrame:
    """``row`` (all columns of ``frame``) beside ``found``, what the function says of the column ``text``.

    ``start`` is called once per task and returns the function of a batch of texts,
    one tuple per text in the order of ``schema``. Null texts arrive as empty ones.
    Because the columns travel inside ``row``, their names cannot clash with ``found``.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = start()
        for batch in batches:
            found = function(["" if t is None else t for t in batch.tolist()])
            yield pd.DataFrame(found, columns=names, dtype=object)

    # Marked as nondeterministic so that a later filter does not run the function a second time.
    udf = F.pandas_udf(run, schema).asNondeterministic()
    return frame.select(F.struct(*[frame[c] for c in frame.columns]).alias("row"), udf(frame[text]).alias("found"))


def each(function: Callable[[str], tuple]) -> Callable[[list[str]], list[tuple]]:
    """The batch form of a function of one text."""
    return lambda texts: [function(t) for t in texts]


def sample_rows(frame: DataFrame, key: str, rows: int, seed: int = 1) -> DataFrame:
    """At most ``rows`` rows, the same ones on every run, spread evenly over the keys.

    Only about as many rows leave the tasks, however many tasks there are.
    """
    share = 1.2 * rows / max(1, frame.count())
    place = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 31)) / (1 << 31)
    return frame.where(place <= share).orderBy(place, F.col(key)).limit(rows)


def passages(docs: DataFrame, rows: int = 300, chars: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Beginnings of a bounded sample of documents, as examples of ordinary text for training."""
    pieces = docs.select(F.col(id_col).alias("id"), F.substring(text_col, 1, chars).alias("text"))
    return [r["text"] for r in sample_rows(pieces, "id", rows).select("text").collect() if r["text"]]


def settled(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the session's shared work folder.

    Lost executors then cost no earlier work, and the next plan knows the table's true size.
    (After ``checkpoint()`` Spark keeps the estimate of the plan that led there, which
    grows without bound in loops with joins.)
    """
    path = new_work_dir(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
