"""Helpers for reading, filtering, joining and materializing corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.joins import broadcast_if_small
from postflow.session import materialize, shuffle_partitions

PARTITIONS_PER_FILE = 32


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null as empty) and ``extra_cols`` to avoid name clashes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce shuffle output into fewer partitions, keeping at least one per core.

    The shuffle partition count is sized for the full texts. Derived data is far smaller, so with
    one file per partition, creating the files would cost more than writing the data.
    """
    spark = df.sparkSession
    n_files = shuffle_partitions(spark) // PARTITIONS_PER_FILE
    return df.coalesce(max(n_files, spark.sparkContext.defaultParallelism))


def coalesce_and_materialize(df: DataFrame) -> DataFrame:
    """Apply ``coalesce_partitions`` to shuffle output and materialize the result."""
    return materialize(coalesce_partitions(df))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``excluded`` on ``doc_id``, keeping all columns.

    Rows that share an ID are kept or dropped together. Rows with a null ID cannot be checked, so
    they are dropped.
    """
    excluded_ids = broadcast_if_small(
        coalesce_and_materialize(
            excluded.select(F.col("doc_id").alias("id")).distinct()
        )
    )
    docs_with_id = documents.filter(F.col("doc_id").isNotNull())
    return docs_with_id.join(
        excluded_ids, F.col("doc_id") == excluded_ids["id"], "left_anti"
    )


def skew_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join ``fact_df`` to ``dim_df``, which grows with the corpus and is never broadcast.

    Adaptive query execution splits a skewed key across tasks, but only if both sides are shuffled
    solely for the join. Materializing ``dim_df`` decouples it from its upstream aggregation.
    """
    return fact_df.join(coalesce_and_materialize(dim_df).hint("merge"), keys, how)
