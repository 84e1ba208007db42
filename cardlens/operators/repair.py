"""Win back rejected CSV lines whose fields are valid but written in another way.

Only fields that fail are touched. White space (U+0000 to U+0020) at their ends goes, and then:

* ``Price`` loses the commas between groups of three digits (``13,000``);
* a single comma in ``Latitude`` or ``Longitude`` without a point is the decimal point;
* ``Transaction_date`` may lack its time, or be ``YYYY-MM-DD`` with or without ``T`` and a time.

Nulls stay rejected, and so does anything else that does not convert.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.text import trim_control
from cardlens.operators.normalize import (
    CSV_CHECK_ORDER,
    DROP,
    classify_csv_lines,
    facts_from_classified,
    keep_valid,
    quarantine_from_classified,
)

GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]+)?\z"
DECIMAL_COMMA = r"^[^,.]*,[^,.]*\z"
DAY_ONLY = r"^[0-9]+/[0-9]+/[0-9]+\z"
ISO_DAY = r"(?s)^([0-9]{4})-([0-9]{2})-([0-9]{2})(T.*)?\z"


def _price(text: Column) -> Column:
    return F.when(text.rlike(GROUPED_NUMBER), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def _degrees(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_COMMA), F.replace(text, F.lit(","), F.lit("."))).otherwise(text)


def _date(text: Column) -> Column:
    year, month, day = (F.regexp_extract(text, ISO_DAY, k) for k in (1, 2, 3))
    exists = F.concat_ws("-", year, month, day).try_cast("date").isNotNull()
    return (
        F.when(text.rlike(DAY_ONLY), F.concat(text, F.lit(" 0:00")))
        .when(text.rlike(ISO_DAY) & exists, F.concat(month, F.lit("/"), day, F.lit("/"), year, F.lit(" 0:00")))
        .otherwise(text)
    )


# Per field: the typed column that is null where the field fails, and how its text is repaired once trimmed.
REPAIRS = {
    "Account_Created": ("_ccc", lambda text: text),
    "Transaction_date": ("_date", _date),
    "Price": ("_amount", _price),
    "Latitude": ("_lat", _degrees),
    "Longitude": ("_lon", _degrees),
}


def _repaired(raw: DataFrame, id_col: str) -> DataFrame:
    """The rejected lines of ``raw``, repaired and classified anew, with their original texts in ``_original``."""
    lines = classify_csv_lines(raw, id_col)
    texts = {
        name: F.when(F.col(typed).isNull(), repair(trim_control(F.col(name)))).otherwise(F.col(name))
        for name, (typed, repair) in REPAIRS.items()
    }
    repaired = lines.withColumns({"_original": F.struct(*CSV_CHECK_ORDER), **texts})
    rejected = keep_valid(repaired, F.when(F.col("reject_field").isNull(), F.lit("valid as written")))
    return classify_csv_lines(rejected, "_id", keep=["_original"])


def repair_rejected_lines(raw: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Transactions of the lines that are rejected as written and valid once repaired, flattened."""
    return flat_transactions(facts_from_classified(_repaired(raw, id_col), DROP))


def beyond_repair(raw: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Quarantine of the lines that stay rejected: the field that still fails, with its original text."""
    lines = _repaired(raw, id_col)
    return quarantine_from_classified(lines.withColumns({name: F.col(f"_original.{name}") for name in CSV_CHECK_ORDER}))


def flat_transactions(tx: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transactions without nesting and without the country, and the columns ``keep``."""
    place = [F.col(f"geolocation.{c}").alias(c) for c in ("latitude", "longitude", "city")]
    client = [F.col(f"client.{c}").alias(c) for c in ("id", "name", "ccc")]
    return tx.select(*keep, *client, "date", "amount", "description", "category", "creditCardType", *place)
