"""A keyed table kept up to date from a stream, one version per micro-batch.

A run of a job writes its versions in turn to ``SLOTS`` folders of its own, so it takes bounded
room and a reader has that many micro-batches to finish. Folders of earlier runs are left as
they are; all but the current one may be removed by hand. A version counts once
its mark is written, after its rows: an interrupted write leaves the version before it in
force. The mark names the stream and the batch that it holds, so a replayed batch changes
nothing, and a stream with a new checkpoint goes on from the rows that it finds.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SLOTS = 8
MARK = "version long, stream string, batch long"


def _newest(spark: SparkSession, path: str) -> Row | None:
    """The mark of the newest complete version, or None if there is none."""
    reader = spark.read.schema(f"{MARK}, slot string").option("ignoreMissingFiles", "true")
    try:
        return reader.parquet(f"{path}/marks").orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the newest version, or None if the table was never written."""
    newest = _newest(spark, path)
    return None if newest is None else spark.read.parquet(f"{path}/rows/{newest['slot']}")


def holds(spark: SparkSession, path: str, stream: str, batch_id: int) -> bool:
    """Whether the newest version is that of this batch, so that the batch is a replay of a finished one."""
    newest = _newest(spark, path)
    return newest is not None and (newest["stream"], newest["batch"]) == (stream, batch_id)


def upsert(path: str, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], stream: str, batch_id: int, run: str) -> None:
    """Write a new version: the newest one merged with the ``changes`` of a stream's batch.

    ``merge(previous, changes)`` returns the full new table; ``previous`` is an
    empty frame with the changes' schema when no version exists yet. ``run`` is a name that
    no earlier run of a job has used; only folders of that name are written again.
    """
    spark = changes.sparkSession
    newest = _newest(spark, path)
    if newest is None:
        version, previous = 0, spark.createDataFrame([], changes.schema)
    elif (newest["stream"], newest["batch"]) == (stream, batch_id):
        return
    else:
        version, previous = newest["version"] + 1, spark.read.parquet(f"{path}/rows/{newest['slot']}")
    slot = f"{run}-{version % SLOTS}"
    merge(previous, changes).write.mode("overwrite").parquet(f"{path}/rows/{slot}")
    mark = spark.createDataFrame([(version, stream, batch_id)], MARK).coalesce(1)
    mark.write.mode("overwrite").parquet(f"{path}/marks/slot={slot}")


def add_counts(key: str, count: str, latest: str | None = None) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that adds the batch's counts to the running totals (and keeps the latest time)."""

    def merge(previous: DataFrame, changes: DataFrame) -> DataFrame:
        p, c = previous.alias("p"), changes.alias("c")
        joined = p.join(c, F.col(f"p.{key}").eqNullSafe(F.col(f"c.{key}")), "full_outer")
        cols = [
            F.coalesce(F.col(f"p.{key}"), F.col(f"c.{key}")).alias(key),
            (F.coalesce(F.col(f"p.{count}"), F.lit(0)) + F.coalesce(F.col(f"c.{count}"), F.lit(0))).alias(count),
        ]
        if latest is not None:
            cols.append(F.greatest(F.col(f"p.{latest}"), F.col(f"c.{latest}")).alias(latest))
        return joined.select(*cols)

    return merge


def replace_rows(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Merge that replaces the rows whose keys appear in the changes."""

    def merge(previous: DataFrame, changes: DataFrame) -> DataFrame:
        cond = [previous[k].eqNullSafe(changes[k]) for k in keys]
        kept = previous.join(changes, cond, "left_anti")
        return kept.unionByName(changes)

    return merge
