"""Strict parsing of strings that must contain exactly one JSON value."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from dinemart.functions.columns import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

_SENTINELS = (uuid.uuid4().hex, uuid.uuid4().hex)

# Delimits temporarily quoted numbers. These are Unicode noncharacters, which are reserved for internal use.
_NUMBER_TAG = "\ufdd0\ufde7\ufdd9\ufdee"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_THROUGH_SEPARATOR_PATTERN = r"(?>[^:,\[]*)."
_REFORMATTED_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+|-0)(?=\s*+[,}\]])"
)


def parse_json_strict(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse the text as `data_type`, returning null unless it is exactly one JSON value matching that type.

    Numbers in string fields keep their original formatting. `from_json` would normalize `4.50` to
    `4.5`, so in the few affected records such numbers are quoted before parsing and unquoted afterwards.
    """

    def parse(quoted: Column) -> Column:
        def restore_numbers(value: Column) -> Column:
            return F.when(
                quoted.contains(_NUMBER_TAG), _unquote_numbers(value, data_type)
            ).otherwise(value)

        return _bind_once(_parse_single_value(quoted, data_type), restore_numbers)

    return _bind_once(
        _quote_numbers(as_column(text), _get_numeric_field_names(data_type)), parse
    )


def is_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one valid JSON object, regardless of its fields."""
    return _parse_single_value(as_column(text), StructType()).isNotNull()


def parse_json_array(text: ColumnOrName) -> Column:
    """Parse a JSON array into an array of strings, returning null unless the text is exactly one array."""
    return parse_json_strict(text, ArrayType(StringType()))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~as_column(text).rlike(r"(?U)\S")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse a single JSON value, returning null if it is malformed or has trailing content.

    `from_json` stops after the first value, so it would accept two concatenated records and silently
    drop the second. To detect this, the text is wrapped in an object between two random sentinel keys.
    The parsed object has exactly those two keys only if the text is one complete value.
    """
    start_key, end_key = _SENTINELS
    wrapped = F.concat(
        F.lit(f'{{"marked":{{"{start_key}":'), text, F.lit(f',"{end_key}":null}}}}')
    )
    wrapper_schema = (
        StructType()
        .add("marked", MapType(StringType(), data_type))
        .add("unreadable", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        has_only_sentinels = F.map_keys(parsed["marked"]) == F.lit([start_key, end_key])
        return F.when(
            parsed["unreadable"].isNull() & has_only_sentinels,
            F.map_values(parsed["marked"])[0],
        )

    return _bind_once(
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _get_numeric_field_names(data_type: DataType) -> list[str]:
    if isinstance(data_type, ArrayType):
        return _get_numeric_field_names(data_type.elementType)
    fields = data_type.fields if isinstance(data_type, StructType) else []
    top_level_names = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return top_level_names + [
        name for field in fields for name in _get_numeric_field_names(field.dataType)
    ]


def _quote_numbers(text: Column, numeric_fields: list[str]) -> Column:
    """Quote and tag numbers that the parser would reformat, except for values of `numeric_fields`."""
    # Cheap pre-check: scan the separators for one followed by a number that may need quoting.
    safe_pattern = "|".join(
        [
            '"',
            *(f'(?<="{name}":)' for name in numeric_fields),
            r"(?!\s*+(?:-0|-?\d++[.eE]))",
        ]
    )
    precheck_pattern = rf"\A(?:{_THROUGH_SEPARATOR_PATTERN}(?:{safe_pattern}))*+{_THROUGH_SEPARATOR_PATTERN}"

    name_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in numeric_fields
    )
    numeric_field_patterns = [
        rf'"{name}"\s*+:\s*+[-+.\deE]++' for name in name_patterns
    ]
    # Each match resumes where the previous one ended and skips whole strings, so it never starts inside a string.
    skip_pattern = "|".join(
        [
            *numeric_field_patterns,
            _JSON_STRING_PATTERN,
            r'[^"\d-]++',
            rf"(?!{_REFORMATTED_NUMBER_PATTERN})-?\d++",
        ]
    )
    quoted = F.regexp_replace(
        text,
        rf"\G((?:{skip_pattern})*+)({_REFORMATTED_NUMBER_PATTERN})",
        f'$1"{_NUMBER_TAG}$2{_NUMBER_TAG}"',
    )
    return F.when(text.rlike(precheck_pattern), quoted).otherwise(text)


def _unquote_numbers(value: Column, data_type: DataType) -> Column:
    """Recursively strip number tags, along with the added quotes in arrays or objects parsed as strings."""
    match data_type:
        case StringType():
            return F.regexp_replace(value, f'"?{_NUMBER_TAG}"?', "")
        case ArrayType():
            return F.transform(
                value, lambda element: _unquote_numbers(element, data_type.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, element: _unquote_numbers(element, data_type.valueType)
            )
        case StructType():
            fields = (
                _unquote_numbers(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
    return value
