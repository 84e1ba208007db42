"""Rows that every corpus operator must survive."""

import pytest

# Extra columns bear names that the operators use inside.
ODD_SCHEMA = "doc_id bigint, text string, id bigint, row string, found string, label string, fp string, n_chars bigint"
# Made up for the tests: nulls, empty and very long texts, ties and repeated rows.
ODD_TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "word " * 30_000), (5, "x" * 60_000), (6, "same words here again"), (6, "same words here again"), (7, "same words here again"), (None, "no id at all"), (8, "Ünïcode 日本語 😀 ▁ text")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, 0, "r", "f", "l", "p", None) for i, t in ODD_TEXTS], ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
