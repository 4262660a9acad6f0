"""Reports based on machine learning models trained on games."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deckwise.models import archetypes, recommender, substitutes, winner
from deckwise.operators.sides import with_game_period
from deckwise.scale.skew import repartition_small_scan
from deckwise.sources.dataset import card_catalog, league_games, stored_games

TRAINING_CUT = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)


def predict_match_winner(
    spark: SparkSession, data_dir: str, cut: datetime.datetime = TRAINING_CUT
) -> DataFrame:
    """Train on games before ``cut`` and predict side 1's win probability from ``cut`` onwards."""
    return winner.predict_winners(
        repartition_small_scan(stored_games(spark, data_dir)), cut
    )


def card_win_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's effect on the win odds, controlling for other cards and strength."""
    return winner.card_effects(repartition_small_scan(stored_games(spark, data_dir)))


def deck_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all played card sets into twelve archetypes."""
    return archetypes.deck_archetypes(stored_games(spark, data_dir))


def recommend_decks(
    spark: SparkSession, data_dir: str, cut: datetime.datetime = TRAINING_CUT
) -> DataFrame:
    """Recommend five unplayed decks per player, training on games before ``cut``."""
    training_games = with_game_period(stored_games(spark, data_dir)).filter(
        col("instant") < cut
    )
    return recommender.recommend_decks(training_games)


def card_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five substitutes for each card, by similarity of role."""
    return substitutes.card_substitutes(
        stored_games(spark, data_dir), card_catalog(spark, data_dir)
    )


def league_card_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five substitutes per card in league games, where decks are built by role."""
    return substitutes.card_substitutes(
        league_games(spark, data_dir), card_catalog(spark, data_dir)
    )
