"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_at_indices(elements: Column, indices: Column) -> Column:
    """Remove the array elements at the zero-based ``indices``, in linear time."""

    def select_remaining(array: Column) -> Column:
        remaining_indices = F.array_except(F.transform(array, lambda _, i: i), indices)
        return F.transform(remaining_indices, lambda i: array[i])

    # Bind the array to a lambda argument so it is evaluated once rather than once per element.
    return F.transform(F.array(elements), select_remaining)[0]
