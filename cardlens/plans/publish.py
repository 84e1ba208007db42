"""Publishing report rows as text messages to per-report result topics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.render import row_text
from cardlens.sources.versions import next_version

DEFAULT_KEY = "1"
# What each report's rows are about; as message keys these spread a topic over its
# partitions and keep the messages about one thing in order.
SUBJECT_COLUMNS = {
    "transactions_per_city": "city",
    "high_value_clients": "name",
    "clients_in_city": "name",
    "category_transactions": "name",
    "last_30_days_as_written": "name",
    "with_country": "client.name",
    "transactions_per_country": "country",
    "transactions_per_payment_type": "creditCardType",
}


def report_messages(report: DataFrame, topic: str, key: str = DEFAULT_KEY, key_column: str | None = None) -> DataFrame:
    """One (topic, key, value) message per report row, the row rendered as bracketed text.

    ``key_column``, when given, is the column whose value in the row is the key, null included.
    """
    keys = F.lit(key) if key_column is None else F.col(key_column).cast("string")
    return report.select(F.lit(topic).alias("topic"), keys.alias("key"), row_text(report.schema).alias("value"))


def result_messages(
    reports: Mapping[str, DataFrame],
    topics: Mapping[str, str] | None = None,
    key: str = DEFAULT_KEY,
    key_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Messages for every row of every report, each report to its own topic.

    Topics default to the report names. Reports named in ``key_columns`` take their keys
    from that column (see ``SUBJECT_COLUMNS``), the others have the fixed ``key``. The union is
    written once per run (see :func:`write_messages`), so the sink batches the sends.
    """
    topics, key_columns = dict(topics or {}), dict(key_columns or {})
    frames = [report_messages(df, topics.get(name, name), key, key_columns.get(name)) for name, df in reports.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_messages(messages: DataFrame, fmt: str = "kafka", path: str | None = None, options: dict | None = None) -> None:
    """Write result messages in one job: to Kafka, or to files partitioned by topic, in a new version of ``path``."""
    if fmt == "kafka":
        messages.write.format("kafka").options(**(options or {})).save()
    else:
        target = next_version(messages.sparkSession, path)
        messages.write.partitionBy("topic").format(fmt).options(**(options or {})).save(target)
