"""Joins that broadcast based on measured size and otherwise salt skewed keys.

Spark's size estimates ignore compression and exploded arrays. A side measured as too large gets a
sort-merge join hint, so that an underestimate cannot trigger an automatic broadcast.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from postflow.operators.bloom import build_bloom_filter, probe_bloom_filter
from postflow.session import materialize

BROADCAST_BYTES = 32 * 2**20
HOT_KEY_ROWS = 100_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000

_BYTES_PER_VALUE = 16
_SALT = "_lane"
_KEY_HASH = "_key_hash"
_MAY_MATCH = "_may_match"

# A function with the same signature as ``lookup``.
type Lookup = Callable[..., DataFrame]


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is small enough to broadcast."""
    row_bytes = sum(
        (_value_bytes(field) for field in df.schema), F.lit(0).cast("bigint")
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` allows it, otherwise a merge hint."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup(
    facts: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, to ``details``, which must not.

    ``how`` is inner, left, left_semi or left_anti. ``details`` is read twice, to measure it and
    to join it, so materialize it if it is expensive to compute.
    """
    return prepare_lookup(facts, details, keys, how)(details)


def choose_lookup_for_size(largest_df: DataFrame) -> Lookup:
    """Return a ``lookup`` for details no larger than ``largest_df``.

    If ``largest_df`` can be broadcast, the returned function skips further size checks.
    """
    return _broadcast_lookup if fits_broadcast(largest_df) else lookup


def prepare_lookup(
    facts: DataFrame, reference_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Choose a reusable strategy for joining ``facts`` to details sized like ``reference_df``."""
    keys = list(keys)
    if fits_broadcast(reference_df):
        return lambda details: _broadcast_lookup(facts, details, keys, how)
    salt_counts = _salt_counts_by_key_hash(facts, keys)
    if not salt_counts:
        return lambda details: facts.join(details.hint("merge"), keys, how)

    key_hash = F.xxhash64(*keys)
    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(
        1
    )
    atomic_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    # The partition ID spreads duplicate rows across salts and is stable across task retries.
    salt = F.hash(F.spark_partition_id(), *atomic_cols)
    salted_facts = facts.withColumn(_SALT, F.pmod(salt, num_salts))

    def join_with_salt(details: DataFrame) -> DataFrame:
        cast_keys = {key: F.col(key).cast(facts.schema[key].dataType) for key in keys}
        replicated = details.withColumns(cast_keys).withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(replicated.hint("merge"), [*keys, _SALT], how).drop(
            _SALT
        )

    return join_with_salt


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``table`` to the rows that may join to ``keys_df``, which is read twice.

    Incremental loads usually join a few keys to a large table. A broadcast semi join then filters
    the table during the scan, so only matches are shuffled. With more keys, a table with non-key
    columns is first scanned for its keys alone, then prefiltered with a Bloom filter.
    """
    if fits_broadcast(keys_df):
        return table.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    if len(table.columns) == len(keys_df.columns):
        return table
    candidates, _ = _split_by_bloom_filter(table, keys_df)
    return candidates


def exclude_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose key is not in ``keys_df``, using null-safe equality.

    Both inputs are read more than once to avoid shuffling the retained rows.
    """
    join_condition = [table[key].eqNullSafe(keys_df[key]) for key in keys_df.columns]
    if fits_broadcast(keys_df):
        return table.join(F.broadcast(keys_df), join_condition, "left_anti")
    candidates, unmatched = _split_by_bloom_filter(table, keys_df)
    return unmatched.union(
        candidates.join(keys_df.hint("merge"), join_condition, "left_anti")
    )


def find_new_rows(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``.

    Keys must be unique on both sides. ``df`` is read more than once.
    """
    return df.join(
        prefilter_by_keys(existing.select(*keys), df.select(*keys)),
        list(keys),
        "left_anti",
    )


def _split_by_bloom_filter(
    table: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows that may match ``keys`` and rows that definitely do not.

    Only hashes are shuffled, to build a Bloom filter of the keys common to both sides. If the
    filter is too large to broadcast, every row is treated as a candidate.
    """
    hashed = table.withColumn(_KEY_HASH, F.xxhash64(*keys.columns))
    cast_keys = [
        F.col(key).try_cast(table.schema[key].dataType) for key in keys.columns
    ]
    key_hashes = keys.select(F.xxhash64(*cast_keys).alias(_KEY_HASH)).hint("merge")
    common_hashes = materialize(
        hashed.select(_KEY_HASH).join(key_hashes, _KEY_HASH, "left_semi")
    )
    bloom_filter = materialize(build_bloom_filter(common_hashes, _KEY_HASH))
    if not fits_broadcast(bloom_filter):
        return table, table.limit(0)
    probed = probe_bloom_filter(
        hashed, _KEY_HASH, F.broadcast(bloom_filter), _MAY_MATCH
    )
    candidates = probed.filter(F.col(_MAY_MATCH))
    unmatched = probed.filter(~F.col(_MAY_MATCH))
    return candidates.select(*table.columns), unmatched.select(*table.columns)


def _broadcast_lookup(
    facts: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    return facts.join(F.broadcast(details), list(keys), how)


def _salt_counts_by_key_hash(facts: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets needed to remove its skew."""
    key_counts = facts.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    hot_keys = key_counts.filter(F.col("count") > HOT_KEY_ROWS).orderBy(F.desc("count"))
    return {
        key: math.ceil(count / HOT_KEY_ROWS)
        for key, count in hot_keys.take(MAX_SALTED_KEYS)
    }


def _value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        payload_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        payload_bytes = F.lit(0)
    else:
        # Each element takes at least two characters in JSON and an eight-byte slot in memory.
        payload_bytes = 4 * F.octet_length(F.to_json(field.name))
    return F.coalesce(payload_bytes, F.lit(0)) + _BYTES_PER_VALUE
