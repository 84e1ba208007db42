"""A seven-line payment CSV covering the parsing and report edge cases.

The names, places and amounts are made up for the tests. Spaces inside quotes
are deliberate; row 6 has no card type (null).
"""

from pyspark.sql import DataFrame, SparkSession

from cardlens.schema import CSV_FIELDS

HEADER = ",".join(CSV_FIELDS)
LINES = [
    '1/2/09 6:17,Product1,1200,Visa," Ana ","London  ",1,1/2/09 6:17,51.5,-0.12,Restaurant',
    "3/1/09 13:08,Product2,500,Visa,Ana,London,2,1/2/09 6:17,51.5,-0.12,Shoping Mall",
    "2/30/09 0:30,Product1,500.01,Amex,Ben,Madrid,3,1/2/09 6:17,40.4,-3.7,Shopping Mall",
    '3/31/09 12:30,Product3,900,Amex,Ben,Madrid,3,1/2/09 6:17,40.4,-3.7," Cinema "',
    "3/15/2009 9:05,Product0,0,Mastercard,Cy,london,4,1/2/09 6:17,51.5,-0.12,car insurance",
    "12/31/95 23:59,Product4,75,,Di,Ottawa,5,1/2/09 6:17,45.4,-75.7,car insurace",
    '3/20/09 7:00 PM,Product4,20,"Visa ",Di,Ottawa,5,1/2/09 6:17,45.4,-75.7,rent',
]


def write_csv(folder: str, lines: list[str] = LINES, name: str = "part-0.csv") -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "".join(line + "\n" for line in lines))
    return folder


def raw_lines(spark: SparkSession, folder: str, lines: list[str] = LINES) -> DataFrame:
    from cardlens.sources.csv import csv_scan

    return csv_scan(spark, write_csv(folder, lines))
