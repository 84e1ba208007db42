"""Schemas shared by the sources, operators and jobs."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven fields of a payment CSV line, in the order the exporter writes them.
CSV_FIELDS = [
    "Transaction_date",
    "Product",
    "Price",
    "Payment_Type",
    "Name",
    "City",
    "Account_Created",
    "Last_Login",
    "Latitude",
    "Longitude",
    "Description",
]

RAW_CSV_SCHEMA = StructType([StructField(f, StringType()) for f in CSV_FIELDS])

# A decoded payment message (the JSON record carried by the input topic).
RECORD_FIELDS = [
    "transactionDate",
    "product",
    "price",
    "paymentType",
    "name",
    "city",
    "ccc",
    "lastLogin",
    "latitude",
    "longitude",
    "description",
]

RECORD_SCHEMA = StructType(
    [
        StructField("transactionDate", TimestampType()),
        StructField("product", StringType()),
        StructField("price", IntegerType()),
        StructField("paymentType", StringType()),
        StructField("name", StringType()),
        StructField("city", StringType()),
        StructField("ccc", IntegerType()),
        StructField("lastLogin", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("description", StringType()),
    ]
)

# Columns of the message stream as the topic source delivers them.
MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("part_no", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_time", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("value", StringType()),
    ]
)

CLIENT_TYPE = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("ccc", LongType()),
    ]
)

GEOLOCATION_TYPE = StructType(
    [
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
    ]
)

# The nested transaction table every report reads.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("client", CLIENT_TYPE),
        StructField("date", DateType()),
        StructField("amount", DoubleType()),
        StructField("description", StringType()),
        StructField("category", StringType()),
        StructField("creditCardType", StringType()),
        StructField("geolocation", GEOLOCATION_TYPE),
    ]
)

POINT_TYPE = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])

SHAPES_SCHEMA = StructType(
    [
        StructField("polygon_id", LongType()),
        StructField("country", StringType()),
        StructField("rings", ArrayType(ArrayType(POINT_TYPE))),
    ]
)

NO_COUNTRY = "N/A"
