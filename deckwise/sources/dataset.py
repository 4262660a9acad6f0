"""Readers for dataset tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from deckwise import schemas
from deckwise.scale.skew import repartition_small_scan
from deckwise.sources.deck_records import read_deck_records, read_deck_stats
from deckwise.sources.filesystem import read_parquet
from deckwise.sources.games import read_games


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset directory."""
    return f"{data_dir}/{table_name}.parquet"


def match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw report lines with their sequence number, source file and arrival time.

    Small inputs are repartitioned to parallelize parsing.
    """
    log_df = read_parquet(spark, schemas.MATCH_LOG, table_path(data_dir, "match_log"))
    return repartition_small_scan(log_df)


def stored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed, nested game records."""
    return read_games(spark, table_path(data_dir, "stored_games"))


def league_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed, nested game records for league mode, in which cards have roles."""
    return read_games(spark, table_path(data_dir, "league_games"))


def game_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from previous text exports, with their source file names."""
    return read_parquet(spark, schemas.GAME_TEXT, table_path(data_dir, "game_text"))


def past_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deck records from a past season, including their player sets."""
    return read_deck_records(spark, table_path(data_dir, "past_decks"))


def read_past_deck_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five statistics for each deck from a past season."""
    return read_deck_stats(spark, table_path(data_dir, "past_decks"))


def card_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name, kind, rarity and cost of each card."""
    return read_parquet(
        spark, schemas.CARD_CATALOG, table_path(data_dir, "card_catalog")
    )
