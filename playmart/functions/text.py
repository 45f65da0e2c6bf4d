"""Column expressions for names, titles and user agents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space, or return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def normalized(text: Column | str) -> Column:
    """Normalize text to lowercase Unicode NFC, and trim and collapse whitespace. Preserve accents."""
    # Spark has no function for NFC, but it ships the ICU library for its collations.
    normalizer = lit("com.ibm.icu.text.Normalizer")
    with_compatibility_forms = lit(False)
    nfc_text = java_method(normalizer, lit("compose"), text, with_compatibility_forms)
    cleaned_text = trim(regexp_replace(lower(nfc_text), r"\s+", " "))
    return when(isnotnull(text), cleaned_text)


def _extract_user_agent_part(user_agent: Column | str, pattern: str) -> Column:
    part = regexp_extract(replace(user_agent, lit('"')), pattern, 1)
    return coalesce(nullif(part, lit("")), lit("unknown"))


def extract_player(user_agent: Column | str) -> Column:
    """Extract `Player` from `Player/version (Device; System)`, defaulting to `unknown`."""
    return _extract_user_agent_part(user_agent, r"\A([^/]*)/")


def extract_device(user_agent: Column | str) -> Column:
    """Extract `Device` from `Player/version (Device; System)`, defaulting to `unknown`."""
    return _extract_user_agent_part(user_agent, r"\A[^(]*\(([^;)]*)[;)]")
