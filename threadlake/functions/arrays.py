"""Array helpers that scale to very long texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
)


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum an array as `data_type`. The array must not contain nulls."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def array_cumsum(values: Column, size: Column) -> Column:
    """Return the cumulative sums of an array of `size` integers.

    Uses a prefix scan that adds the element 1, 2, 4, ... positions back at each step. Appending
    to a growing array instead would take quadratic time on a long text.
    """
    last_step = floor(log2(greatest(size - 1, lit(1)))).cast("int")

    def apply_scan_step(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    return aggregate(sequence(lit(0), last_step), values, apply_scan_step)


def array_shift(values: Column, offset: int) -> Column:
    """Shift an array so that index i holds the element at i + `offset` (a lag, if negative).

    Zipping the result with the original pairs each element with its neighbour, or with null when
    the neighbour is out of bounds.
    """
    if offset >= 0:
        return F.slice(values, offset + 1, F.size(values))
    return F.slice(concat(array_repeat(lit(None), -offset), values), 1, F.size(values))
