"""Source for the landing directory, where a poller saves one file per successful feed response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.feed import HTTP_OK
from postflow.session import batch_bytes


def stream_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files under ``path``, oldest first, as ``schemas.FEED_PAGE_SCHEMA`` rows.

    ``fetched_at`` is the file's modification time and ``fetch_id`` is a hash of its path.
    Names starting with a dot or an underscore are ignored, so a poller can finish writing a file
    before making it visible.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes(spark))
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("fetch_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(HTTP_OK).alias("status_code"),
        F.col("value").alias("body"),
    )
