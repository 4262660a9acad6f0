"""Views of the games table: flattened, by winner and loser, and one row per side.

Side 1 wins only with more crowns, so a draw counts as a win for side 2. All views flatten the games
first, which lets Spark prune unused nested fields from the scan.
"""

from pyspark.sql import DataFrame

from deckwise.functions.dates import parse_timestamp, period_start
from deckwise.functions.expressions import with_column_evaluated_once

_SIDE_FIELDS = {
    "player": "player{}.id",
    "cards": "player{}.deck.cards",
    "strength": "player{}.deck.strength",
    "clan": "player{}.clan_trophies",
    "crown": "crown{}",
}
_FLAT_COLUMNS = {
    f"{name}{side}": field.format(side)
    for side in (1, 2)
    for name, field in _SIDE_FIELDS.items()
}
_OTHER_COLUMNS = f"* EXCEPT ({', '.join(_FLAT_COLUMNS)})"


def flatten_games(games: DataFrame, *trailing_columns: str) -> DataFrame:
    """Flatten the nested player structs into top-level columns, followed by ``trailing_columns``.

    Input that is already flat is returned unchanged.
    """
    if "cards1" in games.columns:
        return games
    excluded_columns = ", ".join(
        ["player1", "player2", "crown1", "crown2", *trailing_columns]
    )
    flat_exprs = [f"{field} AS {name}" for name, field in _FLAT_COLUMNS.items()]
    return games.selectExpr(
        f"* EXCEPT ({excluded_columns})", *flat_exprs, *trailing_columns
    )


def with_game_period(games: DataFrame, grain: str | None = None) -> DataFrame:
    """Flatten games, add the parsed ``instant`` timestamp and drop rows with unparseable dates.

    If ``grain`` is given, also add the period start in a column of that name.
    """
    dated_games = with_column_evaluated_once(
        flatten_games(games), "instant", parse_timestamp("date")
    )
    dated_games = dated_games.filter("instant IS NOT NULL")
    return (
        dated_games
        if grain is None
        else dated_games.withColumn(grain, period_start("instant", grain))
    )


def _own_field_sql(is_first_side: str, field: str) -> str:
    return f"IF({is_first_side}, {field}1, {field}2)"


def _opponent_field_sql(is_first_side: str, field: str) -> str:
    return f"IF({is_first_side}, {field}2, {field}1)"


def compute_outcomes(games: DataFrame) -> DataFrame:
    """Return each game's winner, loser, their decks and the strength gap (winner minus loser)."""
    side1_won = "crown1 > crown2"
    return flatten_games(games).selectExpr(
        _OTHER_COLUMNS,
        f"{_own_field_sql(side1_won, 'player')} AS winner",
        f"{_opponent_field_sql(side1_won, 'player')} AS loser",
        f"{_own_field_sql(side1_won, 'cards')} AS winner_deck",
        f"{_opponent_field_sql(side1_won, 'cards')} AS loser_deck",
        f"{_own_field_sql(side1_won, 'strength')} - {_opponent_field_sql(side1_won, 'strength')} AS gap",
        "crown1 = crown2 AS is_draw",
        "cards1 = cards2 AS is_mirror",
    )


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game, including mirror matches and self-matches, into one row per side.

    ``won`` is true for exactly one of the two rows. ``gap`` is the side's own strength minus the
    opponent's.
    """
    is_side1 = "side = 1"
    return (
        flatten_games(games)
        .selectExpr("*", "explode(array(1, 2)) AS side")
        .selectExpr(
            _OTHER_COLUMNS,
            f"{_own_field_sql(is_side1, 'cards')} AS deck",
            f"{_own_field_sql(is_side1, 'player')} AS player",
            f"{_own_field_sql(is_side1, 'clan')} AS clan",
            f"{_own_field_sql(is_side1, 'strength')} AS strength",
            f"{_opponent_field_sql(is_side1, 'player')} AS opponent",
            f"({is_side1}) = (crown1 > crown2) AS won",
            "crown1 = crown2 AS drawn",
            f"{_own_field_sql(is_side1, 'strength')} - {_opponent_field_sql(is_side1, 'strength')} AS gap",
        )
    )


def explode_sides_by_period(games: DataFrame, grain: str) -> DataFrame:
    """Explode games with a parseable date into sides, with a period column named after ``grain``."""
    return explode_sides(with_game_period(games, grain))


def build_player_timelines(games: DataFrame) -> DataFrame:
    """Return sides with their ``instant``, excluding self-matches and unparseable dates."""
    return explode_sides(with_game_period(games).filter("player1 <> player2"))
