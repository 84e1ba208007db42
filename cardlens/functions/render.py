"""Bracketed row text, the format result topics carry.

A row renders as ``[f1,f2,...]``; a struct field renders the same way, nested.
Nulls print as ``null``; strings are raw; dates are ``yyyy-MM-dd``; doubles use
the JVM's shortest round-trip form (``1200.0``, ``1.0E7``, ``1.0E-4``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

NULL_TEXT = "null"


def _render(col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        parts = [_render(col.getField(f.name), f.dataType) for f in data_type.fields]
        body = F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
        return F.when(col.isNull(), F.lit(NULL_TEXT)).otherwise(body)
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def row_text(schema: StructType, prefix: str | None = None) -> Column:
    """Column rendering every top-level field of ``schema`` as one bracketed line."""
    parts = [
        _render(F.col(f.name if prefix is None else f"{prefix}.{f.name}"), f.dataType) for f in schema.fields
    ]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
