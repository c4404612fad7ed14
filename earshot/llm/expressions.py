"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    regexp_extract,
    split,
    transform,
    translate,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of on every inner lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is no ``://``.

    The host is everything after the first ``://`` up to ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)
