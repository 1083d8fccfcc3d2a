"""Integer arithmetic for results that must not be affected by floating-point error."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, when


def safe_int_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, returning 0 when the divisor is 0."""
    return when(divisor != 0, call_function("div", dividend, divisor)).otherwise(0)


def percent(count: Column, total: Column, decimals: int = 2) -> Column:
    """Return 100 * count / total, rounded half up, or 0 when `total` is 0."""
    scale = 10**decimals
    return (
        safe_int_divide(count.cast("bigint") * (200 * scale) + total, total * 2) / scale
    )
