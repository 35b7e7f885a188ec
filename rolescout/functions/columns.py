"""General-purpose column expressions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without the precision loss of casting to double."""
    return call_function("div", dividend, divisor)


def record(**fields: Column) -> Column:
    """Build a struct with the given field names. Inline an array of these to unpivot columns into rows."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_literal(items: Iterable, data_type: str) -> Column:
    """Build an array literal from JSON. ``lit`` would make several JVM calls per element."""
    return from_json(lit(json.dumps(list(items))), data_type)


def numeric_array_literal(numbers: Sequence[int | float | None]) -> Column:
    """Build an array literal of longs, or of doubles if any number is a float."""
    return array_literal(
        numbers,
        (
            "array<double>"
            if any(isinstance(number, float) for number in numbers)
            else "array<long>"
        ),
    )


def string_at_index(values: Iterable[str], index: Column | str) -> Column:
    """Look up a string by zero-based index. Grouping by index and decoding afterwards keeps grouping keys small."""
    return get(array_literal(values, "array<string>"), index)


def index_of_string(values: Iterable[str], column: Column) -> Column:
    """Return the zero-based index of a string in a short list of constants, or null if it is not found."""
    index = when(column.isNull(), lit(None).cast("int"))
    for position, value in enumerate(values):
        index = index.when(column == value, position)
    return index


def random_key(salt: str, seed: int) -> Column:
    """Return a deterministic pseudo-random sort key from ``row_id``, independent of row order and partitioning.

    xxHash64 is a bijection on 64-bit integers, so distinct rows never tie. ``salt``
    keeps splits, samples and bootstraps independent of each other under the same seed.
    """
    return xxhash64(lit(f"{salt}:{seed}"), col("row_id").cast("long"))
