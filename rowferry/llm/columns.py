"""Helpers for native column expressions that run entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_with_matches(text: Column, pattern: str) -> Column:
    """Return a struct of the regex ``matches`` and the ``gaps`` before, between and after them."""
    return F.struct(
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("matches"),
        F.split(text, pattern, -1).alias("gaps"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and expand its fields into columns, replacing any of the same name."""
    temp_column = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_column, struct)
    fields = {
        field: F.col(temp_column)[field]
        for field in struct_df.schema[temp_column].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_column)
