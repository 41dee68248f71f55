"""JSON records: one object per row, keyed by column name, nulls kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marea.functions.numeric import nan_to_null

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_record(df: DataFrame, columns: list[str] | None = None) -> Column:
    """`to_json` of the row; NaN doubles become null so the text is valid JSON."""
    cols = columns or df.columns
    fields = []
    for name in cols:
        c = F.col(name)
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)
