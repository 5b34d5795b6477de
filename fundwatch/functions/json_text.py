"""Strict JSON parsing. Spark's JSON readers accept partially malformed documents."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)

from fundwatch.functions.text import as_column, blank_to_null

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SPACE = r"[ \t\r\n]*"
_ZERO = r"-?0(\.0+)?([eE][+-]?[0-9]+)?"
_EMPTY_VALUE = (
    rf'\A{_SPACE}(null|false|{_ZERO}|""|\[{_SPACE}\]|\{{{_SPACE}\}}){_SPACE}\z'
)
_OBJECT_START = rf'\A{_SPACE}\{{{_SPACE}"'
_WRAPPER_KEY = "fundwatch_frame"
_END_SENTINEL = "fundwatch_end_of_document"

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]*+)(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Captures the text before the next number that Spark would reformat (group 1) and the number itself (group 2).
_NEXT_NUMBER_TO_QUOTE = rf'\G((?:"{_REST_OF_STRING}|[^"0-9-]++|{_PLAIN_INTEGER})*+)({_NUMBER})(?={_SPACE}[,\]}}])'
_NUMBER_MARKER = "fundwatch_number:"


def is_valid_json(text: Column | str) -> Column:
    """Check whether the entire text is exactly one JSON value. Never returns null.

    Spark stops parsing after the first value, so the text is wrapped in a document whose trailing sentinel
    field is reached only if everything before it is well-formed. Only a single value is valid both as the
    contents of an array and as a field value.
    """
    wrapped = concat(
        lit('{"a":['), text, lit('],"b":'), text, lit(f',"{_END_SENTINEL}":true}}')
    )
    return from_json(wrapped, f"{_END_SENTINEL} boolean", _STRICT)[
        _END_SENTINEL
    ].isNotNull()


def parse_object(text: Column | str, fields: Mapping[str, str]) -> Column:
    """Parse a valid, non-empty JSON object using the name-to-type mapping `fields`; return null for any other text.

    Values that do not match their field's type become null. Typical documents are validated and parsed in one
    pass by wrapping them in an array with a trailing sentinel. The text is parsed again only if that pass fails,
    to distinguish a type mismatch from a syntax error.
    """
    text = as_column(text)
    schema = (
        "struct<"
        + ", ".join(
            f"`{name}`: {dtype}"
            for name, dtype in {**fields, _END_SENTINEL: "string"}.items()
        )
        + ">"
    )
    parsed_wrapper = from_json(
        concat(
            lit(f'{{"{_WRAPPER_KEY}":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}')
        ),
        f"{_WRAPPER_KEY} array<{schema}>, fault string",
        _STRICT | {"columnNameOfCorruptRecord": "fault"},
    )

    def unwrap_document(wrapper: Column) -> Column:
        values = wrapper[_WRAPPER_KEY]
        is_valid = wrapper["fault"].isNull() & get(values, 1)[_END_SENTINEL].isNotNull()
        return when(is_valid, values[0]).when(
            is_valid_json(text), from_json(text, schema)
        )

    return when(
        text.rlike(_OBJECT_START), transform(array(parsed_wrapper), unwrap_document)[0]
    )


def quote_numbers(text: Column | str) -> Column:
    """Rewrite JSON numbers such as 1.50 or 1e3 as marker-prefixed strings so parsing preserves their formatting."""
    return regexp_replace(text, _NEXT_NUMBER_TO_QUOTE, f'$1"{_NUMBER_MARKER}$2"')


def unquote_numbers(value: Column | str) -> Column:
    """Restore the original number literals, including nested ones, in a string field parsed after `quote_numbers`."""
    value = as_column(value)
    unquoted = regexp_replace(
        value, rf'\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*+)"', "$1"
    )
    return when(value.contains(_NUMBER_MARKER), unquoted).otherwise(value)


def object_flags(text: Column | str, key: str) -> Column:
    """Flag which elements of the JSON array at `key` are objects.

    When parsed as a string, an object looks like a string containing one, so all strings and keys are prefixed first.
    """
    prefixed = regexp_replace(text, f'"({_REST_OF_STRING})', '"s$1')
    elements = from_json(prefixed, f"`s{key}` array<string>")[f"s{key}"]
    return transform(elements, lambda element: element.startswith("{"))


def is_empty_json(text: Column | str) -> Column:
    """Check whether the text is blank, or is JSON null, false, zero or an empty string, array or object."""
    return blank_to_null(text).isNull() | as_column(text).rlike(_EMPTY_VALUE)
