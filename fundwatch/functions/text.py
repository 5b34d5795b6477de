"""Column expressions for cleaning free text and identifiers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    btrim,
    col,
    greatest,
    lit,
    lpad,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
_WIDE_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _WIDE_SPACES))
# Null placeholders that spreadsheet and DataFrame exports write to string columns.
MISSING_TOKENS = (
    *("NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "NULL", "null", "None", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)
CNPJ_LENGTH = 14


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Empty strings are preserved."""
    return btrim(trim(text), lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def missing_to_null(
    text: Column | str, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace values that match one of the placeholder `tokens` with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text)


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def cleaned_cnpj(text: Column | str) -> Column:
    """Extract a CNPJ's digits and left-pad with zeros, never truncating. Return null if there are no digits."""
    digits = digits_only(text)
    length = F.length(digits)
    return when(length > 0, lpad(digits, greatest(length, lit(CNPJ_LENGTH)), "0"))


def whole_cnpj(text: Column | str) -> Column:
    """Return a CNPJ's digits if there are exactly `CNPJ_LENGTH` of them, otherwise null."""
    digits = digits_only(text)
    return when(F.length(digits) == CNPJ_LENGTH, digits)


def distinct_words(text: Column | str, ignoring: Sequence[str] = ()) -> Column:
    """Return the text's distinct alphanumeric tokens in upper case, excluding those in `ignoring`."""
    tokens = regexp_extract_all(upper(text), lit(r"[\p{L}\p{N}]+"), 0)
    return array_except(tokens, lit(list(ignoring)).cast("array<string>"))


def position_in(text: Column | str, order: Sequence[str]) -> Column:
    """Return the 1-based position of the text in `order`. Unknown values and nulls sort last."""
    position = array_position(lit(list(order)), as_column(text))
    return when(position > 0, position).otherwise(len(order) + 1).cast("int")
