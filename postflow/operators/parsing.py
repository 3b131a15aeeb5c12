"""Strict, single-pass JSON parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.json_values import MARKER
from postflow.session import ALLOW_DUPLICATE_KEYS_SETTING

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    The optimizer inlines a projected expression into every predicate it pushes past the
    projection. It cannot push a predicate past the generator that produces the predicate's input.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    projected = df.withColumn("_values", values)
    return projected.select("*", F.inline(F.array("_values"))).drop("_values")


def with_json_fields(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Add a struct of selected JSON fields; null unless ``text`` is exactly one object.

    String fields read non-string values as compact JSON text. Unlisted fields are not decoded.
    """
    _allow_duplicate_json_keys(df)
    wrapped = F.concat(F.lit(f'{{"{MARKER}":'), _wrap_with_sentinel(text), F.lit("}"))
    schema = (
        f"{MARKER} array<struct<{fields_ddl}, {MARKER}: boolean>>, unreadable string"
    )
    parsed = F.from_json(wrapped, schema, _STRICT_JSON)
    values = F.col("_frame")[MARKER]
    is_valid = F.col("_frame.unreadable").isNull() & F.get(values, 1)[MARKER]
    value = F.when(is_valid, F.get(values, 0).dropFields(MARKER))
    return (
        with_pushdown_barrier(df, _frame=parsed)
        .withColumn(output_col, value)
        .drop("_frame")
    )


def with_json_members(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add a map of all members of a JSON object; null unless ``text`` is exactly one object.

    Values are variants, which preserve JSON types and distinguish nulls from missing members.
    """
    _allow_duplicate_json_keys(df)
    is_valid = F.try_variant_get("_frame", f"$[1].{MARKER}", "boolean")
    members = F.try_variant_get("_frame", "$[0]", "map<string, variant>")
    parsed = with_pushdown_barrier(
        df, _frame=F.try_parse_json(_wrap_with_sentinel(text))
    )
    return with_pushdown_barrier(
        parsed, **{output_col: F.when(is_valid, members)}
    ).drop("_frame")


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in a JSON array ending in a sentinel, to detect trailing content.

    Spark otherwise stops parsing after the first value. The sentinel is the second element only
    if ``text`` is exactly one value, and the input cannot forge it.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{MARKER}":true}}]'))


def _allow_duplicate_json_keys(df: DataFrame) -> None:
    """Allow duplicate keys when parsing variants, unless the session already sets this option.

    Spark reads the setting at execution time, so it must remain set.
    """
    conf = df.sparkSession.conf
    if conf.get(ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
