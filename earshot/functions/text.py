"""Expressions for raw text fields. Ids must match exactly, so they are not trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, rtrim, sha2, split, when

# Printable ASCII without "~", and short enough for a 255-byte name even when fully escaped.
_SAFE_PARTITION_VALUE_PATTERN = r"\A[ -}]{1,72}\z"


def all_non_empty(*columns: str) -> Column:
    """True if none of the columns is null or ``''``; never null."""
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` != ''" for name in columns)
    )


def is_padded(column: str) -> Column:
    """True if the value starts or ends with a space."""
    return col(column).startswith(" ") | col(column).endswith(" ")


def is_digits(column: str, length: int) -> Column:
    """True if the value is exactly ``length`` ASCII digits."""
    return col(column).rlike(rf"\A[0-9]{{{length}}}\z")


def split_comma_fields(column: str) -> Column:
    """Split on commas, dropping trailing empty fields and keeping inner ones."""
    return split(rtrim(column, lit(",")), ",")


def to_partition_value(column: str) -> Column:
    """Return the value if it is safe in a partition path, otherwise ``~`` + its SHA-256 digest."""
    value = col(column)
    digest = concat(lit("~"), sha2(value, 256))
    return when(value.rlike(_SAFE_PARTITION_VALUE_PATTERN), value).otherwise(digest)
