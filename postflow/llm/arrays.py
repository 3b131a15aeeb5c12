"""Column expressions that process whole arrays in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unpack_struct(struct: Column) -> Column:
    """Expand a struct into columns; unlike ``struct.*``, this evaluates the struct only once."""
    return F.inline(F.array(struct))


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of ``values`` using ``combine``.

    The stride doubles on each pass (Hillis-Steele), so n values take O(n log n) steps.
    Appending one element at a time would copy the result n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        num_passes = F.ceil(F.log2(F.size(array))).cast("int")
        return F.aggregate(indices(num_passes), array, scan_step)

    return let(values, scan)
