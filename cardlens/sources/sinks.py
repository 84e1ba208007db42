"""Report sinks: CSV, ORC and Parquet folders whose newest version counts (see :mod:`cardlens.sources.versions`).

CSV output keeps leading and trailing white space, writes the empty string as
``""`` and null as a distinct marker, so a report reads back exactly (with
:func:`read_report` and the report's schema). Structs cannot go to CSV; export
nested tables flattened (``flat_with_country``) or as Parquet.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cardlens.sources.versions import newest_versions, next_version

CSV = "csv"
ORC = "orc"
PARQUET = "parquet"
# How a null is spelled in CSV output, so that it differs from the empty string. Texts that
# begin with a backslash get one more, so that none of them reads back as null.
CSV_NULL = "\\N"
_ESCAPE = "\\"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "escape": '"',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "emptyValue": "",
    "multiLine": "true",
    "escape": '"',
}


def _texts(frame: DataFrame, change) -> DataFrame:
    """``frame`` with ``change`` made to the text columns that begin with a backslash."""
    text = {f.name for f in frame.schema.fields if isinstance(f.dataType, StringType)}
    changed = lambda c: F.when(F.col(c).startswith(_ESCAPE), change(F.col(c))).otherwise(F.col(c)).alias(c)
    return frame.select(*[changed(c) if c in text else F.col(c) for c in frame.columns])


def write_report(report: DataFrame, path: str, fmt: str, single_file: bool = False) -> None:
    """Write ``report`` to the folder ``path`` in ``fmt``, in place of the report that it held.

    ``single_file=True`` funnels the output through one task (``repartition(1)``
    keeps the upstream work parallel); leave it off for large reports.
    """
    report = _texts(report, lambda c: F.concat(F.lit(_ESCAPE), c)) if fmt == CSV else report
    frame = report.repartition(1) if single_file else report
    writer, path = frame.write, next_version(report.sparkSession, path)
    if fmt == CSV:
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == ORC:
        writer.orc(path)
    elif fmt == PARQUET:
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def read_report(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> DataFrame:
    """The newest report that :func:`write_report` has written to ``path``, with its types.

    Where ``path`` holds one report per ``batch_id=N``, the newest of every batch.
    """
    written = newest_versions(spark, path)
    if not written:
        raise FileNotFoundError(f"no report at {path}")
    reader = spark.read.options(basePath=path, **(CSV_READ_OPTIONS if fmt == CSV else {}))
    found = (reader.schema(schema) if schema is not None else reader).format(fmt).load(written).drop("version")
    return _texts(found, lambda c: F.substr(c, F.lit(2))) if fmt == CSV else found
