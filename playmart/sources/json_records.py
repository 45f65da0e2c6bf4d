"""Parse raw JSON records into typed, cleaned rows, each with a validation status.

Values are first extracted as strings, because a typed JSON schema silently turns `"39"` or `1.5E12`
into null. The cleaning functions then cast them, and failed casts are reported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from playmart.functions.cleaning import cast_field, is_blank, null_if_blank
from playmart.model import REJECTED_TEXT_FIELDS
from playmart.session import repartition_small_input
from playmart.spec import Field, Table

ACCEPTED = "accepted"
BLANK = "blank"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

# Columns that identify a record's source. They are never mapped to a JSON path.
PROVENANCE_COLUMNS = ("file_path", "line_no")

JsonPathMapping = Mapping[Field, str]

_PATH_KEY_PATTERN = r"""\['([^'?]+)'\]|\["([^"?]+)"\]|\.([^.\[*]+)"""
_TOP_LEVEL_PATH = re.compile(rf"\$(?:{_PATH_KEY_PATTERN})")
_ANY_PATH = re.compile(rf"\$(?:{_PATH_KEY_PATTERN}|\[[0-9]+\])+")

_SENTINEL_KEY = "playmart:end-of-record"
# The nonce is random, so input data cannot forge the sentinel.
_SENTINEL_NONCE = uuid.uuid4().hex
_SENTINEL_ITEMS_SQL = f"_parsed.`{_SENTINEL_KEY}`"
_IS_SINGLE_OBJECT_SQL = f"""
    _parsed.damaged IS NULL AND is_valid_utf8(json_text)
    AND get({_SENTINEL_ITEMS_SQL}, 0) IS NOT NULL AND get({_SENTINEL_ITEMS_SQL}, 1).`{_SENTINEL_KEY}` <=> '{_SENTINEL_NONCE}'
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

_INTEGRAL_TYPES = ("int", "bigint", "timestamp_ntz")
_PRECISION_LOSS_PATTERN = r"[0-9](?:[0-9.]{15}|[eE]-)"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_TOKEN = r"(-?[0-9][-+.eE0-9]*+)"
_LONG_NUMBER_CHARS = 1000
_LONG_NUMBER_TOKEN = (
    rf"(?<=[\s:,\[])(?=[-+.eE0-9]{{{_LONG_NUMBER_CHARS}}})"
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*[,\]}])"
)


def build_path_mapping(
    table: Table, paths: Sequence[str] | None = None
) -> JsonPathMapping:
    """Map the fields of `table` to `paths` by position. Field names are the default JSON keys."""
    data_fields = [
        field for field in table.fields if field.name not in PROVENANCE_COLUMNS
    ]
    if paths is None:
        return {field: f"$['{field.name}']" for field in data_fields}
    if len(paths) != len(data_fields):
        raise ValueError(
            f"{table.name} has {len(data_fields)} columns but got {len(paths)} paths"
        )
    for path in paths:
        if not _ANY_PATH.fullmatch(path):
            raise ValueError(
                f"{path!r} is not a path of keys and indexes, like $['tags'][0]"
            )
    return dict(zip(data_fields, paths))


def non_text_mapping(mapping: JsonPathMapping) -> JsonPathMapping:
    """Filter `mapping` to numeric and time fields, the only ones that can fail validation."""
    return {field: path for field, path in mapping.items() if field.type != "string"}


def top_level_key(path: str) -> str | None:
    """Return the key of a top-level path like `$['key']` or `$.key`, or None for a nested path."""
    match = _TOP_LEVEL_PATH.fullmatch(path)
    return match.group(match.lastindex) if match else None


def last_key(path: str) -> str:
    """Return the innermost key of a path, e.g. `tags` for `$.context.tags[0]`."""
    return "".join(re.findall(_PATH_KEY_PATTERN, path)[-1])


def quote_long_numbers() -> Column:
    """Return `json_text` with quotes around any number that is too long for the parser."""
    quoted = regexp_replace(
        "json_text", f"{_STRING_TOKEN}|{_LONG_NUMBER_TOKEN}", '"$1$2"'
    )
    may_have_long_number = octet_length("json_text") >= _LONG_NUMBER_CHARS
    return when(may_have_long_number, quoted).otherwise(col("json_text"))


def extract_raw_values(raw_df: DataFrame, mapping: JsonPathMapping) -> DataFrame:
    """Add one string column per field to `raw_df`, holding its decoded but uncleaned value.

    `is_object` flags rows whose `json_text` is a single JSON object. Otherwise values are undefined.
    """
    keys = sorted(filter(None, set(map(top_level_key, mapping.values()))))
    parsed_df = repartition_small_input(raw_df).withColumn(
        "_parsed", _parse_with_sentinel(keys)
    )
    is_object = F.expr(_IS_SINGLE_OBJECT_SQL)
    if nested_paths := {
        field.name: path for field, path in mapping.items() if not top_level_key(path)
    }:
        parsed_df = parsed_df.withColumn(
            "_tree", try_parse_json(quote_long_numbers())
        ).withColumns(
            {
                name: try_variant_get("_tree", path, "string")
                for name, path in nested_paths.items()
            }
        )
        is_object &= col("_tree").isNotNull()

    # JSON keys are case-sensitive but Spark column names are not, so use positional aliases.
    aliases = {
        key: f"_value{position}" for position, key in enumerate([*keys, _SENTINEL_KEY])
    }
    value_exprs = (
        f"`{aliases.get(top_level_key(p), f.name)}` AS `{f.name}`"
        for f, p in mapping.items()
    )
    extracted_df = (
        parsed_df.withColumn("is_object", _evaluate_once(is_object))
        .selectExpr(
            "*",
            f"inline_outer(slice({_SENTINEL_ITEMS_SQL}, 1, 1)) AS ({', '.join(aliases.values())})",
        )
        .selectExpr(*raw_df.columns, "is_object", *value_exprs)
    )
    integral_paths = {
        field.name: path
        for field, path in mapping.items()
        if field.type in _INTEGRAL_TYPES
    }
    return (
        _with_exact_numbers(extracted_df, integral_paths)
        if integral_paths
        else extracted_df
    )


def conform_to_schema(raw_df: DataFrame, mapping: JsonPathMapping) -> DataFrame:
    """Add the cleaned value of each field, a `verdict` and any `bad_columns` to `raw_df`.

    The verdict is `accepted`, `blank`, `malformed` (not a single JSON object) or `bad_value`
    (a failed cast: non-numeric text, an overflow or a fraction in an integral column).
    """
    typed_cols = sorted(field.name for field in non_text_mapping(mapping))
    df = (
        extract_raw_values(raw_df, mapping)
        .withColumns({field.name: null_if_blank(field.name) for field in mapping})
        .selectExpr(
            "*", *(f"`{name}` IS NOT NULL AS _given_{name}" for name in typed_cols)
        )
    )
    for field in non_text_mapping(mapping):
        df = df.withColumn(field.name, _evaluate_once(cast_field(field)))

    failed_casts = (
        F.expr(f"IF(_given_{name} AND `{name}` IS NULL, '{name}', NULL)")
        for name in typed_cols
    )
    bad_columns = when(col("is_object"), nullif(concat_ws(",", *failed_casts), lit("")))
    verdict = (
        when(bad_columns.isNotNull(), BAD_VALUE)
        .when(col("is_object"), ACCEPTED)
        .when(is_blank("json_text"), BLANK)
        .otherwise(MALFORMED)
    )
    truncated_strings = {
        field.name: cast_field(field)
        for field in mapping
        if field.name not in typed_cols
    }
    return df.withColumns(
        {**truncated_strings, "verdict": verdict, "bad_columns": bad_columns}
    )


def accepted(conformed_df: DataFrame) -> DataFrame:
    """Return the records that passed validation, with their cleaned values."""
    return conformed_df.filter(col("verdict") == ACCEPTED)


def is_rejected() -> Column:
    return col("verdict").isin(MALFORMED, BAD_VALUE)


def rejected(conformed_df: DataFrame) -> DataFrame:
    """Return the rejected records with their original text, source location and reason."""
    rejected_df = conformed_df.filter(is_rejected()).withColumn(
        "reason", col("verdict")
    )
    return rejected_df.select([field.name for field in REJECTED_TEXT_FIELDS])


def _parse_with_sentinel(keys: list[str]) -> Column:
    """Parse `json_text` followed by a sentinel object as a two-element array.

    Spark stops after the first JSON value and ignores trailing content. The sentinel is parsed
    as the second element only if nothing but whitespace follows the record.
    """
    element_type = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    )
    schema = StructType(
        [
            StructField(_SENTINEL_KEY, ArrayType(element_type)),
            StructField("damaged", StringType()),
        ]
    )
    prefix = f'{{"{_SENTINEL_KEY}":['
    sentinel_suffix = f',{{"{_SENTINEL_KEY}":"{_SENTINEL_NONCE}"}}]}}'
    wrapped_json = concat(lit(prefix), quote_long_numbers(), lit(sentinel_suffix))
    return from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _with_exact_numbers(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Restore the values at `paths` that the parser may have rounded.

    Spark parses an unquoted number with a decimal point or exponent as a double, which can alter a
    64-bit ID or drop a tiny fraction. The few at-risk records are re-parsed with numbers quoted.
    """
    may_lose_precision = col("is_object") & F.expr(
        " OR ".join(map(_may_lose_precision_sql, paths))
    )
    quoted = regexp_replace("json_text", f"{_STRING_TOKEN}|{_NUMBER_TOKEN}", '"$1$2"')
    reparsed_df = df.withColumn(
        "_exact", _evaluate_once(when(may_lose_precision, try_parse_json(quoted)))
    )
    exact_values = {
        name: try_variant_get("_exact", path, "string") for name, path in paths.items()
    }
    return reparsed_df.withColumns(
        {name: coalesce(exact_values[name], name) for name in paths}
    ).drop("_exact")


def _may_lose_precision_sql(name: str) -> str:
    """Build a SQL predicate for numbers the parser reformatted that may exceed double precision."""
    matches_source = (
        f"contains(json_text, `{name}` || ',') OR contains(json_text, `{name}` || '}}')"
    )
    exceeds_precision = f"`{name}` || json_text RLIKE r'{_PRECISION_LOSS_PATTERN}'"
    return (
        f"(contains(`{name}`, '.') AND NOT ({matches_source}) AND {exceeds_precision})"
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so it is evaluated once per row.

    Spark would otherwise inline the expression into every downstream filter and compile them all
    into one method that is too large for the JVM to JIT-compile.
    """
    return explode(array(expr))
