"""Tables that jobs extend run by run, in folders ``run=0``, ``run=1`` and so on.

A job writes its marks table last, so that a run without a mark is as if it never was. Its
folders stay, and no later run takes its number. Runs of one job must not overlap.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardlens.sources.versions import next_number


def all_runs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All runs' rows of the table at ``path``; none if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def complete_runs(spark: SparkSession, path: str, schema: str, marks: str) -> DataFrame:
    """The rows at ``path`` of the runs that have a row in the table ``marks``."""
    return all_runs(spark, path, schema).join(all_runs(spark, marks, "run int").distinct(), "run", "left_semi")


def next_run(spark: SparkSession, path: str) -> int:
    """A number that no run has used for any of the tables under ``path``."""
    return next_number(spark, f"{path}/*", "run")
