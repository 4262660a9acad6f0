"""Game-level reports that return one or a few rows per stored game."""

from pyspark.sql import DataFrame, SparkSession

from deckwise.functions.formats import game_line
from deckwise.operators import quality
from deckwise.operators.dedup import dedup_games
from deckwise.operators.sides import flatten_games, compute_outcomes, explode_sides
from deckwise.plans import common_sql as sql
from deckwise.scale.scratch import new_scratch_path
from deckwise.schemas import GAME_COLUMNS
from deckwise.sources.dataset import card_catalog, stored_games
from deckwise.sources.games import (
    read_games_by_month,
    write_games_by_month,
    write_games_text,
)


def export_games_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all games as text files ordered by date, and return each game's line."""
    games = stored_games(spark, data_dir)
    write_games_text(games, new_scratch_path(spark, "game-text"))
    return games.select("seq", game_line().alias("line"))


EXPORT_GAMES_TEXT_SQL = f"""
SELECT seq, concat(
    'date: ', date,
    ', player: ', player1, ', deck: {{ cards: ', cards1,
    ', strength: ', {sql.format_double_sql("strength1")}, ' }}, clanTr: ', clan1,
    ', player: ', player2, ', deck: {{ cards: ', cards2,
    ', strength: ', {sql.format_double_sql("strength2")}, ' }}, clanTr: ', clan2,
    ', crown: ', crown1, ', crown2: ', crown2) AS line
FROM {sql.GAMES}"""


def store_games_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all games partitioned by month, then read them back."""
    path = new_scratch_path(spark, "games-by-month")
    write_games_by_month(stored_games(spark, data_dir), path)
    return flatten_games(
        read_games_by_month(spark, path).select("seq", "month", *GAME_COLUMNS[1:])
    )


STORE_GAMES_BY_MONTH_SQL = f"""
SELECT seq, date_trunc('month', {sql.INSTANT})::DATE AS month, {sql.GAME_VALUE_COLUMNS} FROM {sql.GAMES}"""


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's winner, loser and strength gap, with draw and mirror match flags."""
    return compute_outcomes(stored_games(spark, data_dir)).drop("date")


GAME_OUTCOMES_SQL = f"""
SELECT seq, player AS winner, opponent AS loser, deck AS winner_deck, opposing_deck AS loser_deck,
       gap, drawn AS is_draw, deck = opposing_deck AS is_mirror
FROM {sql.SIDES} WHERE won"""


def deck_participations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per side of each game, as the basis for deck and player aggregations."""
    return explode_sides(stored_games(spark, data_dir)).selectExpr(
        "seq", "side", "date", "deck", "player", "clan", "won", "gap"
    )


DECK_PARTICIPATIONS_SQL = (
    f"SELECT seq, side, date, deck, player, clan, won, gap FROM {sql.SIDES}"
)


def dedup_stored_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored games across separate cleaning runs."""
    return flatten_games(dedup_games(stored_games(spark, data_dir)))


DEDUP_STORED_GAMES_SQL = f"SELECT * FROM {sql.deduplicate_games_sql(sql.GAMES)}"


def near_duplicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate games whose timestamps differ in format or by up to 10 seconds."""
    return quality.near_duplicates(stored_games(spark, data_dir))


NEAR_DUPLICATE_GAMES_SQL = f"""
SELECT seq, lag(seq) OVER same AS previous_seq,
       (epoch_us(instant) - lag(epoch_us(instant)) OVER same) / 1e6 AS gap_seconds,
       date = lag(date) OVER same AS same_date_string
FROM {sql.DATED_SIDES} WHERE side = 1
WINDOW same AS (PARTITION BY list_sort([[player, deck], [opponent, opposing_deck]])
                ORDER BY instant, seq)
QUALIFY gap_seconds <= 10"""


def game_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed data quality check for games that conform to the schema."""
    return quality.sanity_problems(
        stored_games(spark, data_dir), card_catalog(spark, data_dir)
    )


GAME_SANITY_CHECKS_SQL = f"""
WITH sides AS {sql.SIDES}
SELECT seq, 'unreadable_date' AS problem FROM sides WHERE instant IS NULL
UNION SELECT seq, 'malformed_deck' FROM sides WHERE len({sql.deck_cards_sql("deck")}) IS DISTINCT FROM 8
UNION SELECT seq, 'unknown_card' FROM {sql.CARD_USES} ANTI JOIN card_catalog USING (card)
UNION SELECT seq, 'empty_player' FROM sides WHERE player = ''
UNION SELECT seq, 'self_match' FROM sides WHERE player = opponent
UNION SELECT seq, 'negative_value' FROM sides WHERE clan < 0 OR own_strength < 0
UNION SELECT seq, 'negative_value' FROM stored_games WHERE crown1 < 0 OR crown2 < 0"""
