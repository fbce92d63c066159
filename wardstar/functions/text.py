"""Column expressions for matching names, formatting codes and parsing numbers from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lower, rtrim, trim, when

# A number in a test result: up to nine ASCII digits and an optional fractional part.
NUMBER_PATTERN = r"[0-9]{1,9}(?:\.[0-9]+)?"


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim trailing spaces to match how the source systems compare strings."""
    return lower(rtrim(text))


def is_named(text: Column | str, name: str) -> Column:
    """Check whether ``text`` equals ``name``, ignoring case and trailing spaces."""
    return normalize_text(text) == name.rstrip(" ").lower()


def mentions(text: Column | str, keyword: str) -> Column:
    """Check whether ``text`` contains ``keyword`` as a substring, ignoring case."""
    return lower(text).contains(keyword.lower())


def diagnosis_code() -> Column:
    """Build ``<code>_<version>`` (null if either is null), as meanings vary by ICD version."""
    return concat("icd_code", lit("_"), col("icd_version").cast("string"))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_unsigned_number(text: Column | str) -> Column:
    """Parse an unsigned number, ignoring surrounding spaces. Return null for invalid input."""
    trimmed = trim(text)
    return when(is_full_match(trimmed, NUMBER_PATTERN), trimmed.try_cast("double"))
