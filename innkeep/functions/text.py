"""String normalization helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, as validation treats them alike. Whitespace is not empty."""
    return F.when(text != "", text)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, for values such as currency and country codes."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
