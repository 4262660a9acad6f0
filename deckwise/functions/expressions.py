"""Helpers for building Spark SQL expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods that have no ``selectExpr`` equivalent."""
    return [expr(expression) for expression in expressions]


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that it pushes down. It can't inline
    the output of a generator, so the value is passed through a single-element ``explode``.
    """
    return df.withColumn(name, explode(array(value)))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
