"""Data quality checks on raw inputs: malformed values and rows that joins would silently drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from earshot.functions.dates import calendar_day
from earshot.functions.rates import null_to_zero
from earshot.functions.text import (
    split_comma_fields,
    is_digits,
    is_padded,
    all_non_empty,
)


def _is_malformed(column_name: str) -> Column:
    """Check whether a non-empty ``value`` violates the expected format of the given raw column."""
    if column_name == "play_ts":
        return ~is_digits("value", 10)
    if column_name in ("play_date", "click_date"):
        return calendar_day("value").isNull()
    if column_name == "line":
        return col("value").startswith(",") | (
            array_size(split_comma_fields("value")) < 2
        )
    return lit(False)


def _count_where(condition: Column) -> Column:
    return null_to_zero(F.sum(when(condition, col("count"))))


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Count missing, padded, malformed and distinct values, returning one row per string column.

    The table is scanned once, and each distinct value is validated only once.
    """
    values = df.select(posexplode(array(*df.columns)).alias("column", "value"))

    def build_profile(position: int, name: str) -> Column:
        is_current_column = col("column") == position
        is_populated = is_current_column & all_non_empty("value")
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            _count_where(is_current_column).alias("total_rows"),
            _count_where(is_current_column & ~is_populated).alias("missing_values"),
            _count_where(is_populated & is_padded("value")).alias("padded_values"),
            _count_where(is_populated & _is_malformed(name)).alias("malformed_values"),
            count_if(is_populated).alias("distinct_values"),
        )

    # Use a global aggregate so that an empty table still reports its columns.
    profiles = array(
        *(build_profile(position, name) for position, name in enumerate(df.columns))
    )
    summary = values.groupBy("column", "value").count().agg(profiles.alias("profiles"))
    return summary.select(inline("profiles"))


def unmatched_keys(
    relationship: str, df: DataFrame, reference: DataFrame, key: str
) -> DataFrame:
    """Return a one-row summary of total rows and the rows and keys missing from ``reference``."""
    reference_keys = reference.select(key).distinct().withColumn("found", lit(True))
    is_unmatched = col("found").isNull()
    return (
        df.groupBy(key)
        .count()
        .join(reference_keys, key, "left")
        .agg(
            lit(relationship).alias("link"),
            null_to_zero(F.sum("count")).alias("total_rows"),
            _count_where(is_unmatched).alias("unmatched_rows"),
            count_if(is_unmatched).alias("unmatched_keys"),
        )
    )
