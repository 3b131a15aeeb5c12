"""Lossless TSV format that preserves all characters and nulls.

Line breaks and tabs are written as backslash escapes, so each record is one line and large
files are splittable. Null is written as ``\\N``, which cannot collide with an escaped string.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Character -> escape sequence. Backslash is escaped first and its sequence has no second
# backslash, so every backslash in a file starts an escape and plain replacement can unescape it.
ESCAPES = (
    ("\\", r"\134"),
    ("\t", r"\t"),
    ("\n", r"\n"),
    ("\r", r"\r"),
    ("\0", r"\000"),
    ('"', r"\042"),
)

_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_lossless(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of escaped TSV files with headers."""
    _replace_in_text(df, ESCAPES).write.options(**_OPTIONS).csv(path)


def read_lossless(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read and unescape TSV files written by ``write_lossless``."""
    escaped = spark.read.schema(schema).options(**_OPTIONS).csv(path)
    return _replace_in_text(
        escaped, tuple((escape, char) for char, escape in reversed(ESCAPES))
    )


def _replace_in_text(
    df: DataFrame, replacements: tuple[tuple[str, str], ...]
) -> DataFrame:
    def apply_replacement(column: Column, replacement: tuple[str, str]) -> Column:
        return F.replace(column, *map(F.lit, replacement))

    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: reduce(apply_replacement, replacements, F.col(name))
            for name in string_columns
        }
    )
