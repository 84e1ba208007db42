"""Named tables stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

from pyspark.sql import DataFrame, SparkSession

CARD_PAYMENTS = "card_payments"
PAYMENT_MESSAGES = "payment_messages"
GEOCODE_REPLIES = "geocode_replies"
COUNTRY_SHAPES = "country_shapes"

# Session setting: the partitions over which growing tables are spread when read. Set it only
# for tables held in a few large row groups, which a few tasks would otherwise parse.
INPUT_PARTITIONS = "spark.cardlens.inputPartitions"
# Key each growing table is spread on, so that repeated rows stay together.
SPREAD_KEYS = {
    CARD_PAYMENTS: ["line_id"],
    PAYMENT_MESSAGES: ["topic", "part_no", "msg_offset"],
    GEOCODE_REPLIES: ["reply_id"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; Spark prunes columns and pushes filters into the scan."""
    df = spark.read.parquet(table_path(folder, name))
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions), *SPREAD_KEYS[name]) if partitions and name in SPREAD_KEYS else df
