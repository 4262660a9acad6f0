"""Read and write games as nested Parquet records, and export them as human-readable text."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deckwise import schemas
from deckwise.functions.dates import with_period_columns
from deckwise.functions.formats import game_line
from deckwise.sources.commits import is_commit_table
from deckwise.sources.filesystem import read_parquet, require_paths_absent
from deckwise.sources.game_table import GameTable


def read_games(spark: SparkSession, path: str) -> DataFrame:
    """Read typed games from plain files, monthly partitions or a game table. ``seq`` is unique."""
    if is_commit_table(spark, path):
        return GameTable(spark, path).read_in_sequence()
    return read_parquet(spark, schemas.GAMES, path).selectExpr(*schemas.GAME_COLUMNS)


def write_games(games: DataFrame, path: str) -> None:
    """Write typed games as Parquet. ``path`` must not already exist."""
    require_paths_absent(games.sparkSession, path)
    games.select(*schemas.GAME_COLUMNS).write.parquet(path)


def write_games_by_month(games: DataFrame, path: str) -> None:
    """Write typed games partitioned by month. Unparseable dates go to the null partition."""
    require_paths_absent(games.sparkSession, path)
    with_month_df = with_period_columns(games.select(*schemas.GAME_COLUMNS), "month")
    with_month_df.write.partitionBy("month").parquet(path)


def read_games_by_month(
    spark: SparkSession, path: str, month: datetime.date | None = None
) -> DataFrame:
    """Read games with their ``month``. Pass the first day of a month to read only its partition."""
    games_df = read_parquet(spark, f"{schemas.GAMES}, month DATE", path)
    return games_df if month is None else games_df.filter(col("month") == month)


def write_games_text(games: DataFrame, path: str) -> None:
    """Write one line per game, globally sorted by date and ``seq`` in file name order."""
    require_paths_absent(games.sparkSession, path)
    games.orderBy("date", "seq").select(game_line()).write.text(path)
