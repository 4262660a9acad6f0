"""Card substitutes: the cards that the rest of a deck best predicts when one card is removed.

A ridge regression predicts each card of a deck from the others (EASE); see Steck, "Embarrassingly
shallow autoencoders for sparse data", WWW 2019. It needs only the number of distinct card sets per
card pair, so Spark reduces the games to at most 5,050 counts and the fit is a 100 by 100 inverse.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from deckwise.functions.cards import NUM_CARD_IDS, format_card
from deckwise.operators.cards import card_pair_counts, card_set_counts, with_card_name
from deckwise.operators.ranking import leaderboard_sort_order
from deckwise.scale.top import top_k_per_group


def card_substitutes(games: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` substitutes for each played card.

    ``score`` is the mean prediction for the substitute over the card's sets with that card removed,
    scaled by the fraction of those sets that don't already contain the substitute.
    """
    cooccurrence = _card_cooccurrence_matrix(games)
    played_cards = np.flatnonzero(np.diag(cooccurrence))
    scores = _replacement_scores(cooccurrence[np.ix_(played_cards, played_cards)])
    pairs = pa.table(
        {
            "card": np.repeat(played_cards, len(played_cards)),
            "substitute": np.tile(played_cards, len(played_cards)),
            "score": scores.ravel(),
        }
    )
    scores_df = games.sparkSession.createDataFrame(pairs).filter("card <> substitute")
    top_substitutes = top_k_per_group(
        scores_df, leaderboard_sort_order("score", "substitute"), k, per=["card"]
    )
    for column in ("card", "substitute"):
        top_substitutes = with_card_name(
            top_substitutes.withColumn(column, format_card(column)), catalog, column
        )
    return top_substitutes.select(
        "card", "card_name", "rank", "substitute", "substitute_name", "score"
    )


def _card_cooccurrence_matrix(games: DataFrame) -> np.ndarray:
    pair_counts = card_pair_counts(card_set_counts(games).withColumn("games", lit(1)))
    cooccurrence = np.zeros((NUM_CARD_IDS, NUM_CARD_IDS))
    for card_a, card_b, set_count in pair_counts.select(
        "card_a", "card_b", "games"
    ).collect():
        cooccurrence[card_a, card_b] = cooccurrence[card_b, card_a] = set_count
    return cooccurrence


def _replacement_scores(cooccurrence: np.ndarray) -> np.ndarray:
    set_counts = np.diag(cooccurrence)
    identity = np.eye(len(cooccurrence))
    # Scale the L2 penalty with the data. Every deck has eight cards, so with weak regularization
    # the model would learn only that some card is missing, and not which.
    precision = np.linalg.inv(
        cooccurrence + identity * set_counts.sum() / max(len(set_counts), 1)
    )
    weights = identity - precision / np.diag(precision)
    conditional_probs = cooccurrence / set_counts[:, None]
    return (conditional_probs - identity) @ weights * (1 - conditional_probs)
