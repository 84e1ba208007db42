"""Payment CSV files: reading landing files and exporting records in their layout."""

import csv
import io
import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.dates import MICROS_PER_DAY, utc_day
from cardlens.schema import CSV_FIELDS

# Options that keep every field's text exactly as written: no trimming, no type
# inference, and an empty unquoted field (only) read as null.
READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header line; only the beginning of each file is read, on the executors."""

    def first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = []
            for file in batch["path"]:
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))
                with store.open_input_stream(name) as stream, io.TextIOWrapper(stream, "utf-8", newline="") as text:
                    lines.append(next(csv.reader(text), []))
            yield pd.DataFrame({"path": batch["path"], "names": lines}, dtype=object)

    files = spark.read.format("binaryFile").load(path).select("path")
    found: dict[tuple[str, ...], list[str]] = {}
    for row in files.mapInPandas(first_lines, "path string, names array<string>").collect():
        if row["names"]:
            found.setdefault(tuple(row["names"]), []).append(row["path"])
    return found


def csv_scan(
    spark: SparkSession,
    path: str,
    fields: list[str] = CSV_FIELDS,
    key_col: str | None = None,
    file_col: str | None = None,
    **options: str,
) -> DataFrame:
    """Read payment CSV files with a header line as untyped text.

    Columns are bound by each file's own header (never by position), so files of one
    folder may order them differently; extra columns are ignored. Every value is kept
    exactly as written. ``path`` may be a folder, a file or a glob. A header-only file
    yields no rows. ``key_col``, when a file carries such a column, is kept in front as a
    BIGINT line key; ``file_col`` names a column for the file that held the line.

    By default a quoted field may hold line ends, which makes a file one task. Where no
    field does, pass ``multiLine="false"``, and large files are split over many tasks.
    """
    opts = {**READ_OPTIONS, **options}
    headers = _headers(spark, path)
    parts = []
    for names, files in sorted(headers.items()):
        if missing := [f for f in fields if f not in names]:
            raise ValueError(f"CSV input at {files[0]} lacks columns {missing}")
        # Positions stand for the names, which may repeat or differ in case only.
        schema = ", ".join(f"c{k} string" for k in range(len(names)))
        raw = spark.read.options(**opts).schema(schema).csv(files)
        key = [] if key_col is None or not any(key_col in h for h in headers) else [key_col]
        columns = [(F.col(f"c{names.index(c)}") if c in names else F.lit(None)).cast("long").alias(c) for c in key]
        source = [] if file_col is None else [F.col("_metadata.file_path").alias(file_col)]
        parts.append(raw.select(*columns, *[F.col(f"c{names.index(f)}").alias(f) for f in fields], *source))
    if not parts:
        raise FileNotFoundError(f"no payment CSV input at {path}")
    return reduce(DataFrame.unionByName, parts)


def _clock_text(ts) -> F.Column:
    """``M/d/yy h:mm`` of an instant in UTC (12-hour clock without AM/PM)."""
    day = utc_day(ts)
    minute_of_day = F.floor((F.unix_micros(ts) - F.unix_date(day).cast("long") * MICROS_PER_DAY) / 60_000_000)
    hour24 = F.floor(minute_of_day / 60)
    hour12 = ((hour24 + 11) % 12) + 1
    minute = minute_of_day % 60
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(day, "M/d/yy"),
            F.lit(" "),
            hour12.cast("string"),
            F.lit(":"),
            F.lpad(minute.cast("string"), 2, "0"),
        ),
    )


def csv_lines(records: DataFrame) -> DataFrame:
    """Payment records in the raw 11-field CSV layout, all strings.

    Times become ``M/d/yy h:mm`` in UTC; numbers their decimal text (coordinates
    read back as the same double); texts are unchanged and nulls stay null.
    """
    return records.select(
        _clock_text(F.col("transactionDate")).alias("Transaction_date"),
        F.col("product").alias("Product"),
        F.col("price").cast("string").alias("Price"),
        F.col("paymentType").alias("Payment_Type"),
        F.col("name").alias("Name"),
        F.col("city").alias("City"),
        F.col("ccc").cast("string").alias("Account_Created"),
        _clock_text(F.col("lastLogin")).alias("Last_Login"),
        F.col("latitude").cast("string").alias("Latitude"),
        F.col("longitude").cast("string").alias("Longitude"),
        F.col("description").alias("Description"),
    )


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Write CSV lines with a header to a new folder so :func:`csv_scan` reads back the same text."""
    (
        lines.write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("escape", '"')
        .csv(path)
    )
