"""The eight payment reports: name, how to compute it, and how it is stored."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.categories import LEISURE
from cardlens.operators import reports
from cardlens.sources.sinks import CSV, ORC, PARQUET


# The report that is the enriched table itself.
ENRICHED = "with_country"


@dataclass(frozen=True)
class Report:
    """One report: its name, the folder of its per-batch stream output, storage format,
    how to compute it, and (for reports that keep only some rows) the row test
    that decides whether it has any rows at all."""

    name: str
    folder: str
    fmt: str
    compute: Callable[..., DataFrame]
    keeps: Callable[[], Column] | None = None

    def present(self, valid: Column | None = None) -> Column:
        """Aggregate that counts the transactions this report would keep (among
        the rows where ``valid`` holds, when given)."""
        test = F.lit(True) if self.keeps is None else self.keeps()
        return F.count_if(test if valid is None else valid & test)


def _last_30(tx: DataFrame, recent_days: int | None) -> DataFrame:
    if recent_days is None:
        return reports.last_30_days_as_written(tx)
    return reports.last_n_days(tx, recent_days)


def _recent_keeps() -> Column:
    # Rows of the 30-day report: every dated row as written; with a day count the
    # window may still be empty, so its emptiness is checked on the report itself.
    return F.col("date").isNotNull()


# In publishing order. ``compute`` takes (transactions, enriched, recent_days).
REPORTS = [
    Report("transactions_per_city", "city_report", CSV, lambda tx, en, d: reports.transactions_per_city(tx)),
    Report(
        "high_value_clients",
        "high_value",
        ORC,
        lambda tx, en, d: reports.high_value_clients(tx),
        lambda: F.col("amount") > reports.HIGH_VALUE_THRESHOLD,
    ),
    Report(
        "clients_in_city",
        "london",
        PARQUET,
        lambda tx, en, d: reports.clients_in_city(tx),
        lambda: F.col("geolocation.city") == reports.HOME_CITY,
    ),
    Report(
        "category_transactions",
        "leisure",
        CSV,
        lambda tx, en, d: reports.category_transactions(tx),
        lambda: F.col("category") == LEISURE,
    ),
    Report("last_30_days_as_written", "last_30_days", CSV, lambda tx, en, d: _last_30(tx, d), _recent_keeps),
    Report(ENRICHED, "with_country", PARQUET, lambda tx, en, d: en),
    Report("transactions_per_country", "country_report", CSV, lambda tx, en, d: reports.transactions_per_country(en)),
    Report("transactions_per_payment_type", "card_type_report", CSV, lambda tx, en, d: reports.transactions_per_payment_type(tx)),
]
REPORT_NAMES = [r.name for r in REPORTS]
