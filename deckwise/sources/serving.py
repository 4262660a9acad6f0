"""Serving-layer outputs: catalog tables, text files and wide-column cells."""

import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit

from deckwise.functions.formats import double_text, stats_json
from deckwise.scale.skew import get_target_parallelism
from deckwise.sources.commits import CommitTable, list_commits
from deckwise.sources.filesystem import literal, require_paths_absent

CELLS_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING"

# Retain recent versions, since in-flight queries may still read one after the view is swapped.
_RETAINED_VERSIONS = 3


class _SmallPartitions(CommitTable):
    """A table with many small partitions, repartitioned so AQE won't write them all in one task."""

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(get_target_parallelism(self.spark), *self.partition_by)


def publish_table(
    df: DataFrame,
    table_name: str,
    location: str | None = None,
    partition_by: Sequence[str] = (),
    small_partitions: bool = False,
) -> DataFrame:
    """Atomically create or replace a catalog table and return its contents.

    Data is written to a new directory under ``location`` (in the warehouse by default) and
    registered as a versioned table. ``table_name`` is a view that is swapped to the new version
    once the write completes, so readers see either the old or the new data even if the job fails.
    """
    spark = df.sparkSession
    schema_ddl = df.schema.toDDL()
    table_exists = spark.catalog.tableExists(table_name)
    table_cls = _SmallPartitions if small_partitions else CommitTable
    commit_table = table_cls(
        spark,
        location or _default_table_location(spark, table_name),
        schema_ddl,
        partition_by,
    )
    commit = commit_table.replace(df)

    timestamp_ns = time.time_ns()
    versioned_name = f"{table_name}__v{timestamp_ns}"
    # Spark treats the location of an unpartitioned table as a glob pattern.
    data_path = commit.path if partition_by else literal(commit.path)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    table_ddl = f"({schema_ddl}) USING parquet {partition_clause} LOCATION :folder"
    spark.sql(
        f"CREATE TABLE {_quote_identifier(versioned_name)} {table_ddl}",
        {"folder": data_path},
    )
    if partition_by:
        spark.catalog.recoverPartitions(versioned_name)
    if table_exists and spark.catalog.getTable(table_name).tableType != "VIEW":
        # Rename a table we didn't create, since dropping it could delete its data files.
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table_name)} RENAME TO {_quote_identifier(f'{table_name}__replaced{timestamp_ns}')}"
        )
        table_exists = False
    view_query = f"SELECT {', '.join(map(_quote_identifier, df.columns))} FROM {_quote_identifier(versioned_name)}"
    spark.sql(
        f"{'ALTER' if table_exists else 'CREATE'} VIEW {_quote_identifier(table_name)} AS {view_query}"
    )
    _unregister_old_versions(spark, table_name)
    return spark.table(table_name)


def read_published_table(
    spark: SparkSession, table_name: str, location: str | None = None
) -> DataFrame:
    """Read a published table from the session catalog, falling back to its latest files."""
    if spark.catalog.tableExists(table_name):
        return spark.table(table_name)
    commits = list_commits(
        spark, location or _default_table_location(spark, table_name)
    )
    if not commits:
        raise ValueError(f"nothing was published as {table_name!r}")
    return spark.read.parquet(literal(commits[-1].path))


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _unregister_old_versions(spark: SparkSession, table_name: str) -> None:
    """Drop all but the most recent versions from the catalog, keeping their data files."""
    database, _, name = table_name.rpartition(".")
    database_clause = f"IN {_quote_identifier(database)}" if database else ""
    tables = spark.sql(
        f"SHOW TABLES {database_clause} LIKE :names", {"names": f"{name}__v*"}
    ).collect()
    versions = [
        row
        for row in tables
        if re.fullmatch("__v[0-9]{19}", row.tableName[len(name) :])
    ]
    for version in sorted(versions)[:-_RETAINED_VERSIONS]:
        spark.sql(
            f"DROP TABLE {_quote_identifier(f'{version.namespace}.{version.tableName}')}"
        )


def _default_table_location(spark: SparkSession, table_name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{table_name}.versions"


def write_leaderboard_text(leaderboard_df: DataFrame, path: str) -> None:
    """Write a top-K leaderboard to a single file as tab-separated rank and JSON statistics."""
    require_paths_absent(leaderboard_df.sparkSession, path)
    sorted_df = leaderboard_df.repartition(1).sortWithinPartitions("rank")
    sorted_df.select(concat_ws("\t", "rank", stats_json())).write.text(path)


def to_cells(leaderboard_df: DataFrame, k: int) -> DataFrame:
    """Unpivot a top-``k`` leaderboard into string cells, zero-padding row keys to sort by rank."""
    key_width = max(3, len(str(k)))
    wide_df = leaderboard_df.select(
        format_string(f"%0{key_width}d", "rank").alias("row_key"),
        lit("deck").alias("family"),
        col("deck").alias("id"),
        col("victories").cast("string"),
        col("games").cast("string"),
        col("players").cast("string"),
        col("clan_max").cast("string").alias("clanMax"),
        double_text("strength").alias("strength"),
    )
    return wide_df.unpivot(["row_key", "family"], None, "qualifier", "value")


def write_cells(cells_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the cells at ``path``, sorted for bulk loading, and return them."""
    table = CommitTable(cells_df.sparkSession, path, CELLS_SCHEMA)
    table.replace(cells_df.orderBy("row_key", "qualifier"))
    return table.read()
