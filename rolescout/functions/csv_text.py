"""Parse raw CSV records into typed values.

Spark's CSV reader maps fields by position using one schema for all files. Column order varies between
input files, so records are split into arrays here and mapped using each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StructField,
    TimestampType,
)

_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_QUOTED_PART = r'\A"((?:[^"]++|"")*+)"?'
_INTEGER_PATTERN = r"\A *+-?[0-9]++(?:\.0++)? *+\z"


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of strings. Only records containing quotes use the slower regex parser."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _QUOTED_PART, "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD))
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def get_field_text(fields: Column, index: Column) -> Column:
    """Return the field at ``index``, or null if it is empty or the index is out of range."""
    return nullif(get(fields, index), lit(""))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse integers such as ``7``, `` 7 `` and ``7.0``. Return null for any other format or on overflow."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_typed_value(text: Column, field: StructField) -> Column:
    """Parse text as the field's declared type. Malformed values become null instead of raising an error."""
    data_type = field.dataType
    if field.name == "win":
        normalized = lower(trim(text))
        return (
            when(normalized == "true", 1)
            .when(normalized == "false", 0)
            .otherwise(parse_integer(text, data_type))
        )
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, TimestampType):
        # Timestamps without a time zone are parsed as UTC, regardless of the session time zone.
        return coalesce(
            concat(trim(text), lit("Z")).try_cast(data_type), text.try_cast(data_type)
        )
    if isinstance(data_type, ArrayType):
        return transform(
            split(text, ","), lambda item: parse_integer(item, data_type.elementType)
        )
    return text
