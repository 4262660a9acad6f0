"""Logistic regression models of the winner, fitted on decided games between two well-formed decks.

Each card is a feature: 1 if only side 1 holds it, -1 if only side 2 does, else 0. Its feature index
is its card id; any extra numeric features (the ``measures`` column) are indexed after the cards.
"""

import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from deckwise.functions.cards import (
    DECK_SIZE,
    NUM_CARD_IDS,
    decode_card_set,
    format_card,
    with_card_set,
)
from deckwise.models.logistic import fit_logistic
from deckwise.operators.sides import with_game_period, flatten_games
from deckwise.scale.scratch import materialize

L2_PENALTY = 10.0

_STRENGTH_GAP = "strength1 - strength2"
_CLAN_GAP = "(double(clan1) - clan2) / 1000"
_FIRST_SIDE_ADVANTAGE = "1D"


def card_effects(games: DataFrame, l2_penalty: float = L2_PENALTY) -> DataFrame:
    """Estimate the effect of each card, and of one point of ``strength``, on the log-odds of winning.

    The weights minimize the total log loss plus ``l2_penalty`` times their squared norm, without an
    intercept. The ``games`` column counts the games in which the two sides differ in the feature.
    """
    examples = _with_features(materialize(_decided_games(games, [_STRENGTH_GAP])))
    weights = fit_logistic(examples, NUM_CARD_IDS + 1, l2_penalty)
    is_card = f"index < {NUM_CARD_IDS}"
    on_one_side_only = "array_contains(cards1, index) <> array_contains(cards2, index)"
    return (
        examples.selectExpr("*", "explode(array_distinct(indices)) AS index")
        .groupBy("index")
        .agg(
            expr(
                f"count_if(IF({is_card}, {on_one_side_only}, measures[0] <> 0)) AS games"
            )
        )
        .select(
            when(expr(is_card), format_card("index"))
            .otherwise("strength")
            .alias("feature"),
            "games",
            expr(f"{_array_sql(weights)}[index] AS weight"),
        )
    )


def predict_winners(
    games: DataFrame,
    cutoff: datetime.datetime,
    l2_penalty: float = L2_PENALTY,
    max_strength_gap: float = 8,
    max_clan_gap: float = 5000,
    max_log_odds: float = 20,
) -> DataFrame:
    """Train on the games before ``cutoff`` and predict side 1's win probability for the rest.

    The features are cards, strength gap and clan trophy gap. Both gaps and the log-odds are clipped,
    so that a corrupt value can't dominate the fit or force a probability of 0 or 1.
    """
    clipped_gaps = [
        _clip_sql(_STRENGTH_GAP, max_strength_gap),
        _clip_sql(_CLAN_GAP, max_clan_gap / 1000),
    ]
    extra_features = [*clipped_gaps, _FIRST_SIDE_ADVANTAGE]
    dated_games = with_game_period(games)
    before_cutoff = col("instant") < cutoff
    train_df = _with_features(
        materialize(_decided_games(dated_games.filter(before_cutoff), extra_features))
    )
    weights = fit_logistic(train_df, NUM_CARD_IDS + len(extra_features), l2_penalty)
    terms = f"zip_with(indices, values, (index, value) -> {_array_sql(weights)}[index] * value)"
    log_odds = _clip_sql(
        f"aggregate({terms}, 0D, (total, term) -> total + term)", max_log_odds
    )
    return _with_features(
        _decided_games(dated_games.filter(~before_cutoff), extra_features)
    ).selectExpr(
        "seq", "label AS side1_won", f"1 / (1 + exp(-{log_odds})) AS probability"
    )


def _clip_sql(expression: str, limit: float) -> str:
    return f"greatest(-{limit}, least({limit}, nanvl({expression}, 0)))"


def _array_sql(weights: np.ndarray) -> str:
    return f"array({', '.join(f'{weight}D' for weight in weights)})"


def _decided_games(games: DataFrame, extra_features: list[str]) -> DataFrame:
    """Select decided games with well-formed decks, kept compact as every training pass scans them."""
    decided_df = flatten_games(games).filter("crown1 <> crown2")
    for side in (1, 2):
        decided_df = with_card_set(decided_df, f"cards{side}", f"set{side}")
    measures_expr = f"array({', '.join(extra_features)}) AS measures"
    return decided_df.selectExpr(
        "seq", "crown1 > crown2 AS label", "set1", "set2", measures_expr
    )


def _with_features(decided_df: DataFrame) -> DataFrame:
    extra_indices = f"sequence({NUM_CARD_IDS}, {NUM_CARD_IDS - 1} + size(measures))"
    card_columns = {
        "cards1": decode_card_set("set1"),
        "cards2": decode_card_set("set2"),
    }
    signs = f"array_repeat(1D, {DECK_SIZE}) || array_repeat(-1D, {DECK_SIZE})"
    return decided_df.withColumns(card_columns).selectExpr(
        "*",
        f"cards1 || cards2 || {extra_indices} AS indices",
        f"{signs} || measures AS values",
    )
