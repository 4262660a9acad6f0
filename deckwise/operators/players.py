"""Player statistics, streaks and connected components of the opponent graph.

A bot can account for a large share of all games, so these operators avoid sending all of a
player's games to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from deckwise.functions.expressions import exprs
from deckwise.operators.ranking import MIN_GAMES, filter_eligible
from deckwise.operators.sides import (
    compute_outcomes,
    explode_sides,
    build_player_timelines,
)
from deckwise.operators.stats import (
    WIN_COUNT_MERGE_AGGS,
    WIN_COUNT_AGGS,
    compute_win_counts,
)
from deckwise.scale.components import with_connected_component
from deckwise.scale.ordered import KeyWindow, apply_ordered_by_key
from deckwise.scale.scratch import materialize
from deckwise.scale.skew import with_join_hint, join_skewed


def compute_player_stats(games: DataFrame) -> DataFrame:
    """Compute each player's games, wins, draws, distinct opponents and decks, and favourite deck."""
    game_sides = explode_sides(games)
    player_deck_stats = game_sides.groupBy("player", "deck").agg(
        *exprs(
            *WIN_COUNT_AGGS,
            "count_if(drawn) AS draws",
            "sum(strength) AS total_strength",
        )
    )
    player_stats = player_deck_stats.groupBy("player").agg(
        *exprs(
            *WIN_COUNT_MERGE_AGGS,
            "sum(draws) AS draws",
            "count(*) AS decks",
            "max(struct(games, deck)).deck AS favourite_deck",
            "sum(total_strength) / sum(games) AS mean_strength",
        )
    )
    opponent_counts = game_sides.groupBy("player").agg(
        expr("count(DISTINCT opponent) AS opponents")
    )
    return player_stats.join(opponent_counts, "player").selectExpr(
        "player",
        "games",
        "victories",
        "draws",
        "opponents",
        "decks",
        "favourite_deck",
        "mean_strength",
    )


def _select_player_histories(games: DataFrame) -> DataFrame:
    return build_player_timelines(games).selectExpr(
        "player", "instant", "seq", "deck", "won"
    )


def find_longest_win_streaks(games: DataFrame) -> DataFrame:
    """Find each player's longest win streak and its first deck. Ties go to the earliest streak."""

    def select_longest_streak(history: DataFrame, window: KeyWindow) -> DataFrame:
        # Gaps and islands: all wins in a streak have the same running loss count.
        streaks = (
            window.with_running_sum(history, "losses", expr("int(NOT won)"))
            .filter("won")
            .groupBy("player", "losses")
            .agg(
                *exprs(
                    "count(*) AS wins",
                    "min(struct(instant, seq, deck)) AS first",
                    "max(struct(instant, seq)) AS last",
                )
            )
        )
        streak_expr = "struct(wins, first.seq AS first_seq, last.seq AS last_seq, first.deck AS deck)"
        return streaks.groupBy("player").agg(
            expr(f"max_by({streak_expr}, struct(wins, -losses)) AS streak")
        )

    longest_streaks = apply_ordered_by_key(
        _select_player_histories(games),
        ["player"],
        ["instant", "seq"],
        select_longest_streak,
    )
    return longest_streaks.select("player", "streak.*")


def find_deck_usage_streaks(games: DataFrame) -> DataFrame:
    """Find and number each player's runs of consecutive games with one deck, with the next deck."""

    def aggregate_streaks(history: DataFrame, window: KeyWindow) -> DataFrame:
        history = window.with_previous(history, "previous_deck", col("deck"))
        deck_changed = expr("int(deck IS DISTINCT FROM previous_deck)")
        history = window.with_running_sum(history, "spell_no", deck_changed)
        return (
            window.with_next(history, "following", col("deck"))
            .groupBy("player", "spell_no", "deck")
            .agg(
                *exprs(
                    "min(instant) AS started_at",
                    "max(instant) AS ended_at",
                    "count(*) AS games",
                    "count_if(won) AS victories",
                    "max(nullif(following, deck)) AS next_deck",
                )
            )
        )

    return apply_ordered_by_key(
        _select_player_histories(games),
        ["player"],
        ["instant", "seq"],
        aggregate_streaks,
    )


def find_player_pools(games: DataFrame) -> DataFrame:
    """Find each player's ``pool``: their connected component, labelled by its minimum player ID."""
    edges = materialize(
        games.selectExpr(
            "least(player1.id, player2.id) AS a",
            "greatest(player1.id, player2.id) AS b",
        )
        .groupBy("a", "b")
        .count()
    )
    # Attribute each game to only one of its players to avoid double counting in the pool totals.
    players = (
        edges.selectExpr("stack(2, a, count, b, 0L) AS (player, games)")
        .groupBy("player")
        .agg(expr("sum(games) AS games"))
    )
    members = materialize(
        with_connected_component(players, "player", edges.select("a", "b"))
    )
    totals = members.groupBy("component").agg(
        *exprs(
            "min(player) AS pool",
            "count(*) AS pool_players",
            "sum(games) AS pool_games",
        )
    )
    return join_skewed(members.drop("games"), totals, "component").drop("component")


def compute_deck_win_ratio_lift(
    games: DataFrame, min_games: int = MIN_GAMES, prior_games: int = 10
) -> DataFrame:
    """Compare each deck's win ratio with the ratio its players achieve with their *other* decks.

    The difference, ``edge``, is the deck's lift over its players' skill. Each player's baseline is
    smoothed with ``prior_games`` games at a 50% win ratio, so a single-deck player counts as average.
    """
    player_deck_counts = materialize(
        compute_win_counts(explode_sides(games), ["player", "deck"])
    )
    player_totals = player_deck_counts.groupBy("player").agg(
        *exprs("sum(victories) AS all_victories", "sum(games) AS all_games")
    )
    baseline_expr = f"(all_victories - victories + {prior_games} / 2) / (all_games - games + {prior_games})"
    # Round down to multiples of 2**-24 so the floating-point sum doesn't depend on row order.
    expected_wins_expr = f"sum(games * (floor({baseline_expr} * {2**24}) / {2**24})) AS expected_victories"
    deck_stats = (
        join_skewed(player_deck_counts, player_totals, "player")
        .groupBy("deck")
        .agg(*exprs(*WIN_COUNT_MERGE_AGGS, expected_wins_expr))
    )
    return filter_eligible(deck_stats, min_games).selectExpr(
        "deck",
        "games",
        "victories / games AS ratio",
        "expected_victories / games AS expected_ratio",
        "(victories - expected_victories) / games AS edge",
    )


def detect_win_farming(
    games: DataFrame, min_wins: int = 10, min_share: float = 0.25
) -> DataFrame:
    """Find players with at least ``min_wins`` and ``min_share`` of their wins against one opponent.

    Without ``min_wins``, every player with few wins would be flagged. Self-matches are excluded.
    """
    wins = compute_outcomes(games).filter("winner <> loser")
    wins_by_opponent = materialize(
        wins.groupBy("winner", "loser").agg(expr("count(*) AS victories"))
    )
    totals = materialize(
        wins_by_opponent.groupBy("winner").agg(expr("sum(victories) AS total"))
    )
    return (
        wins_by_opponent.filter(col("victories") >= min_wins)
        .join(with_join_hint(totals), "winner")
        .selectExpr(
            "winner AS player",
            "loser AS opponent",
            "victories",
            "victories / total AS share",
        )
        .filter(col("share") >= min_share)
    )
