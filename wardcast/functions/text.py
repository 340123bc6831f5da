"""String formatting helpers for labels, numbers and identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(label: Column | str) -> Column:
    """Trim and uppercase a label, preserving accents and internal spaces."""
    return F.upper(F.trim(label))


def zero_padded(number: Column, width: int = 2) -> Column:
    """Left-pad an integer with zeros to at least ``width`` characters. Longer values are never truncated."""
    text = number.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name so Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"
