"""Load-time cleaning: cast raw JSON strings to their declared types.

Each function takes the name of a string column. Conversions return null for invalid or out-of-range
values, regardless of the session's ANSI mode. The rules are written in SQL because a load applies
them to every column, and a SQL expression needs one JVM call instead of dozens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from playmart.functions.times import from_epoch_ms
from playmart.spec import Field

_BLANK_PATTERN = r"\A\s*\z"
_PADDING_CHARS = "0+- \t\n\v\f\r"
_NUMBER_PATTERN = r"\A\s*[-+]?([0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\s*\z"

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999


def is_blank(col_name: str) -> Column:
    """Return true for strings that are empty or contain only ASCII whitespace."""
    return expr(_blank_sql(col_name))


def null_if_empty(col_name: str) -> Column:
    return expr(f"nullif(`{col_name}`, '')")


def null_if_blank(col_name: str) -> Column:
    """Replace empty or blank strings with null. Other strings are not trimmed."""
    return expr(f"IF({_blank_sql(col_name)}, NULL, `{col_name}`)")


def truncate_to_bytes(col_name: str, max_bytes: int) -> Column:
    """Truncate a string to at most `max_bytes` UTF-8 bytes without splitting a code point."""
    column = f"`{col_name}`"
    # Of the code points that start within max_bytes + 1 bytes, only the last exceeds the limit.
    char_count = (
        f"length(CAST(substr(CAST({column} AS binary), 1, {max_bytes + 1}) AS string))"
    )
    return expr(
        f"IF(octet_length({column}) > {max_bytes}, left({column}, {char_count} - 1), {column})"
    )


def parse_bigint(col_name: str) -> Column:
    """Parse an exact integer value, such as `39`, `200.0` or `1.5E12`, as a bigint."""
    column = f"`{col_name}`"
    is_plain_integer = f"NOT contains({column}, '.') AND string(try_cast({column} AS bigint)) = {column}"
    # Check the range first so the decimal parser never has to expand an extreme exponent.
    bounded_value = (
        f"IF(abs(try_cast({column} AS double)) BETWEEN 0.5D AND 1e19, {column}, NULL)"
    )
    rounded = f"try_cast(try_cast({bounded_value} AS decimal(20,0)) AS bigint)"
    digits = f"btrim(replace(substring_index(upper({column}), 'E', 1), '.'), '{_PADDING_CHARS}')"
    # Rounding is lossless if the significant digits are unchanged.
    exact_value = f"CASE {digits} WHEN '' THEN 0 WHEN btrim(string({rounded}), '-0') THEN {rounded} END"
    return expr(f"""CASE WHEN {is_plain_integer} THEN try_cast({column} AS bigint)
                 WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN {exact_value} END""")


def parse_double(col_name: str) -> Column:
    """Parse a string in decimal notation as a finite double."""
    value = f"try_cast(`{col_name}` AS double)"
    is_valid = (
        f"`{col_name}` RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('infinity')"
    )
    return expr(f"IF({is_valid}, {value}, NULL)")


def parse_epoch_ms(col_name: str) -> Column:
    """Parse integer epoch milliseconds as a UTC `timestamp_ntz` in the years 1 to 9999."""
    millis = parse_bigint(col_name)
    return from_epoch_ms(when(millis.between(_FIRST_MS, _LAST_MS), millis))


def cast_field(field: Field) -> Column:
    """Cast the non-blank strings in the column for `field` to its declared type and width."""
    match field.type:
        case "string":
            return (
                col(field.name)
                if field.width is None
                else truncate_to_bytes(field.name, field.width)
            )
        case "bigint":
            return parse_bigint(field.name)
        case "int":
            return parse_bigint(field.name).try_cast("int")
        case "double":
            return parse_double(field.name)
        case "timestamp_ntz":
            return parse_epoch_ms(field.name)
    raise ValueError(
        f"cannot load {field.name} from JSON: unsupported type {field.type}"
    )


def _blank_sql(col_name: str) -> str:
    # Whitespace sorts before "!", so the comparison short-circuits the regex for most strings.
    return f"`{col_name}` < '!' AND `{col_name}` RLIKE r'{_BLANK_PATTERN}'"
