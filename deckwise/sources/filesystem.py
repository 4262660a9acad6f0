"""Path utilities built on the Hadoop ``FileSystem`` API."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_hadoop_class(spark: SparkSession, class_name: str):
    """Return a Hadoop client class, such as ``fs.Path``, from the JVM."""
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str, **options: str
) -> DataFrame:
    """Read Parquet files or directories with an explicit schema and no glob expansion."""
    return spark.read.schema(schema).options(**options).parquet(*map(literal, paths))


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    for path in paths:
        file_system, hadoop_path = resolve(spark, path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(f"output path exists: {path}")


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    file_system, hadoop_path = resolve(spark, f"{literal(base_dir)}/{pattern}")
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in matches)
