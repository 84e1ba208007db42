"""The batch job: one folder of payment CSV files in, eight report folders out.

The input is read and validated once, and its typed lines are stored under the shared
work folder. The enriched table is written first; the other reports read their own
columns of it. Each report is written once, and its row count is observed during that
write instead of by a second pass.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from cardlens.operators.geo import attach_country, counted_lookup, country_index, without_country
from cardlens.operators.normalize import DROP, FAIL, classify_csv_lines, facts_from_classified, quarantine_from_classified
from cardlens.plans.registry import ENRICHED, REPORTS
from cardlens.plans.workspace import checkpoint_root, stored
from cardlens.sources.csv import csv_scan
from cardlens.sources.sinks import PARQUET, read_report, write_report

SUMMARY_SCHEMA = StructType(
    [StructField("report", StringType()), StructField("format", StringType()), StructField("rows", LongType())]
)
QUARANTINE_FOLDER = "quarantine_bad_rows"


def batch_reports(
    spark: SparkSession,
    input_path: str,
    out_dir: str,
    shapes: DataFrame,
    on_error: str = FAIL,
    recent_days: int | None = None,
    id_col: str | None = None,
    single_file: bool = False,
    csv_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read payment CSV files, write the eight reports under ``out_dir``, return a summary.

    ``on_error="fail"`` stops before writing anything when a line is invalid;
    ``"drop"`` writes the rejected lines to ``out_dir/quarantine_bad_rows``.
    ``csv_options`` go to :func:`csv_scan`, such as ``{"multiLine": "false"}`` for large files.
    ``recent_days`` switches the 30-day report to the true N-day window.
    Returns one row per report: its name, format and the rows written.
    """
    if not out_dir:
        raise ValueError("an output folder is required")
    checkpoint_root(spark)
    try:
        raw = csv_scan(spark, input_path, key_col=id_col, file_col="source_file", **(csv_options or {}))
    except AnalysisException as err:
        raise FileNotFoundError(f"no payment CSV input at {input_path}") from err

    classified = stored(classify_csv_lines(raw, id_col), "lines")
    if on_error == FAIL:
        bad = classified.where(F.col("reject_field").isNotNull()).select("_id", "reject_field").head(1)
        if bad:
            raise ValueError(f"invalid input line {bad[0]['_id']}: field {bad[0]['reject_field']}")
    elif on_error == DROP:
        write_report(quarantine_from_classified(classified), f"{out_dir}/{QUARANTINE_FOLDER}", PARQUET)
    else:
        raise ValueError(f"on_error must be {FAIL!r} or {DROP!r}")

    def write(name: str, fmt: str, frame: DataFrame) -> int:
        written = Observation(name)
        write_report(frame.observe(written, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}", fmt, single_file=single_file)
        return int(written.get["rows"])

    tx = facts_from_classified(classified, DROP)
    lookup = stored(counted_lookup(tx, country_index(shapes)), "countries")
    rows = {ENRICHED: write(ENRICHED, PARQUET, attach_country(tx, lookup))}
    enriched = read_report(spark, f"{out_dir}/{ENRICHED}", PARQUET, tx.schema)
    for report in REPORTS:
        if report.name != ENRICHED:
            rows[report.name] = write(report.name, report.fmt, report.compute(without_country(enriched), enriched, recent_days))
    return spark.createDataFrame([(r.name, r.fmt, rows[r.name]) for r in REPORTS], SUMMARY_SCHEMA)
