"""Expressions for parsing CSV content stored in a string column.

Spark's built-in CSV parser is permissive: it reads ``12,5`` or ``1d`` as numbers and does not report why
a line is malformed. These expressions parse strictly and support any number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from riskloom.functions.numbers import finite

NOT_A_NUMBER = "NaN"

# Matches one field and its trailing comma. Possessive quantifiers prevent a regex stack overflow on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def split_lines(content: Column) -> Column:
    """Split file content into lines, removing LF and CRLF line endings."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def first_line(content: Column) -> Column:
    """Return the first line of the file content without splitting the rest."""
    return F.split(content, r"\r?\n", 2)[0]


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def is_number_or_missing(field: Column, data_type: DataType) -> Column:
    """Return whether a field is missing or is a valid number for ``data_type``."""
    if isinstance(data_type, DoubleType):
        return field.isin("", NOT_A_NUMBER) | field.rlike(_DECIMAL_PATTERN)
    return (field == "") | (
        field.rlike(_INTEGER_PATTERN) & field.try_cast(data_type).isNotNull()
    )


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast a validated field to ``data_type``, returning null for empty, NaN or infinite values."""
    value = F.when(field != "", field.try_cast(data_type))
    return finite(value) if isinstance(data_type, DoubleType) else value
