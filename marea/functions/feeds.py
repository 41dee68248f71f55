"""Expressions that repair and parse delivered feed lines.

Every check is a built-in expression, so parsing runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marea.model import INDICATORS

# Damaged spellings of `à`: Windows-1250 `ŕ` and the Unicode replacement char.
DAMAGED_A = "\u0155\ufffd"
REPAIRED_A = "àà"

# Text the feeds use for a missing measure, matched exactly (case counts).
MISSING_TOKENS = ("", "NA", "n.d.", "NaN")

YEAR_PATTERN = r"^[0-9]{4}\z"
# Digits with an optional leading minus and at most one decimal point.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def repair_header(header: Column) -> Column:
    return F.translate(header, DAMAGED_A, REPAIRED_A)


def _lookup(repaired: Column, attr: str) -> Column:
    out = F.lit(None).cast("string")
    for ind in reversed(INDICATORS):
        out = F.when(repaired == F.lit(ind.header), F.lit(getattr(ind, attr))).otherwise(out)
    return out


def header_measure(repaired: Column) -> Column:
    """Measure name for a repaired header; NULL for an unknown header."""
    return _lookup(repaired, "key")


def header_snapshot_column(repaired: Column) -> Column:
    return _lookup(repaired, "snapshot_column")


def parse_year(anno: Column) -> Column:
    """INT year when the text is four digits after trimming outer spaces."""
    trimmed = F.trim(anno)
    return F.when(trimmed.rlike(YEAR_PATTERN), trimmed.cast("int"))


def is_missing_value(valore: Column) -> Column:
    return valore.isNull() | valore.isin(*MISSING_TOKENS)


def is_decimal(valore: Column) -> Column:
    return F.coalesce(valore.rlike(DECIMAL_PATTERN), F.lit(False))


def is_bad_value(valore: Column) -> Column:
    return ~is_missing_value(valore) & ~is_decimal(valore)


def parse_value(valore: Column) -> Column:
    """The measure as double; NULL for missing tokens and malformed text."""
    return F.when(is_decimal(valore), valore.cast("double"))


def feed_name(file_path: Column) -> Column:
    """The folder after `landing/` in a delivered file's path."""
    name = F.regexp_extract(file_path, r"landing/([^/]+)", 1)
    return F.when(name != "", name)


def is_revision_file(file_path: Column) -> Column:
    return file_path.contains("/revisioni/")
