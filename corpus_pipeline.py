"""Pipeline that turns a raw corpus into packed training sequences.

Each stage consumes the full output of the previous one. That output is materialized to shared
storage and read back, so losing an executor never causes an earlier stage to be recomputed.

Every stage except the last preserves its input columns, including any extra ones. Null text is
treated as empty, text length is unlimited, and empty input produces empty output. Filtering stages
key on ``doc_id``: rows with a null ID are dropped, and rows sharing an ID are filtered together.
"""

from pyspark.sql import DataFrame, SparkSession

from postflow.llm.corpus import read_corpus_table
from postflow.llm.decontamination import decontaminate
from postflow.llm.near_duplicates import drop_near_duplicates
from postflow.llm.packing import build_packing_manifest
from postflow.llm.quality import drop_low_quality
from postflow.llm.secrets import redact_secrets
from postflow.session import work_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, stub and repetitive documents, and outliers within each language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster; empty texts never match."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords and keys with a placeholder, without dropping any rows."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in the folder ``sf_dir``."""
    staging_dir = work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs
