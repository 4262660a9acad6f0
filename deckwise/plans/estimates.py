"""Approximate reports that trade a small, bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from deckwise.operators import neighbours, sketches
from deckwise.scale.scratch import new_scratch_path
from deckwise.sources.commits import CommitTable
from deckwise.sources.dataset import stored_games


def approx_deck_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per deck and merge them to estimate distinct players per period."""
    sketch_table = CommitTable(
        spark, new_scratch_path(spark, "sketches"), sketches.DAILY_SKETCHES_SCHEMA
    )
    sketch_table.add(
        sketches.build_daily_player_sketches(stored_games(spark, data_dir))
    )
    return sketches.estimate_deck_players(sketch_table.read())


def approx_combination_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct player count for each combination of two, three or four cards."""
    return sketches.estimate_combination_players(stored_games(spark, data_dir))


def approx_win_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each eligible deck's strength gap in the games it won."""
    return sketches.estimate_win_gap_quantiles(stored_games(spark, data_dir))


def approx_popular_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decks used by approximately 0.5% or more of each month's game sides."""
    return sketches.estimate_popular_decks(stored_games(spark, data_dir))


def approx_similar_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rarely played card set's nearest established neighbour as a proxy for its stats."""
    return neighbours.nearest_established(stored_games(spark, data_dir))
