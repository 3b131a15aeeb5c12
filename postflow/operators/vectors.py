"""Fixed-dimension embeddings of weighted words, and nearest-neighbour search over them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.parsing import with_pushdown_barrier
from postflow.operators.ranking import top_per_key
from postflow.operators.tiles import top_matches_per_tile
from postflow.session import shuffle_partitions

DIMENSIONS_PER_WORD = 8

# Further digits depend on summation order and would break ties between identical vectors.
COSINE_DECIMALS = 10


def sparse_random_projection(
    weights: DataFrame, key: str, dimensions: int
) -> DataFrame:
    """Compute a unit ``vector`` for each ``key`` from its ``word`` and ``weight`` rows.

    Each word is hashed to a few dimensions and signs (Kane and Nelson, 2014), which approximately
    preserves the angles of the original space with one dimension per word.
    """
    block_size = dimensions // DIMENSIONS_PER_WORD
    word_hash = F.hash("word", "part")
    axis = F.col("part") * block_size + F.pmod(word_hash, F.lit(block_size))
    # Repartition once before the explode to avoid shuffling the exploded rows twice.
    sparse_vectors = (
        weights.repartition(shuffle_partitions(weights.sparkSession), key)
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(DIMENSIONS_PER_WORD - 1)))
        )
        .groupBy(key, axis.alias("axis"))
        .agg(F.sum(F.signum(word_hash) * F.col("weight")).alias("value"))
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("axis", "value"))).alias(
                "sparse"
            )
        )
    )
    zeros = F.map_from_arrays(
        F.sequence(F.lit(0), F.lit(dimensions - 1)),
        F.array_repeat(F.lit(0.0), dimensions),
    )
    dense = F.map_zip_with(
        zeros, "sparse", lambda _, zero, value: F.coalesce(value, zero)
    )
    return with_unit_vector(sparse_vectors, F.map_values(dense)).drop("sparse")


def with_unit_vector(df: DataFrame, vector: Column) -> DataFrame:
    """Add the L2-normalized ``vector``, leaving zero vectors unchanged."""
    unscaled = with_pushdown_barrier(df, _unscaled=vector)
    with_norm = with_pushdown_barrier(
        unscaled, _length=F.sqrt(dot("_unscaled", "_unscaled"))
    )
    normalized = F.transform(
        "_unscaled", lambda x: x / F.greatest("_length", F.lit(1e-300))
    )
    return with_norm.select(
        *df.columns, normalized.cast("array<float>").alias("vector")
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def nearest_vectors(vectors: DataFrame, key: str, limit: int) -> DataFrame:
    """Find the exact ``limit`` nearest neighbours of each ``key`` by cosine similarity.

    ``vectors`` must be materialized and L2-normalized. The result has ``id``, ``match``,
    ``similarity`` and ``rank``, with ties broken by the smallest ``match``. All pairs are compared
    in tiles, so the work is quadratic in the number of vectors while tile size stays bounded.
    """
    entries = vectors.select(
        F.lit("all").alias("group"), F.col(key).alias("id"), "vector"
    )
    matches = top_matches_per_tile(
        entries, _cosine_similarities, limit, min_similarity=-1.0
    )
    return top_per_key(matches, ["id"], [F.desc("similarity"), "match"], limit, "rank")


def _cosine_similarities(ones: pa.Table, others: pa.Table) -> np.ndarray:
    cosines = _to_matrix(ones) @ _to_matrix(others).T
    return cosines.round(COSINE_DECIMALS, out=cosines).clip(-1, 1, out=cosines)


def _to_matrix(entries: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(entries["vector"])
        .to_numpy()
        .reshape(len(entries), -1)
        .astype(float)
    )
